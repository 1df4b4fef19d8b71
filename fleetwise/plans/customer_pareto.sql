-- include: current_events
-- include: customer_levels
SELECT customer_id, total_loads_delivered, volume_rank,
       round(running * 10000.0 / total) / 100 AS cumulative_share_pct,
       (running - total_loads_delivered) * 100 < 80 * total AS in_first_80_pct
FROM (
    SELECT customer_id, total_loads_delivered,
           row_number() OVER w AS volume_rank,
           sum(total_loads_delivered) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(total_loads_delivered) OVER () AS total
    FROM levels
    WINDOW w AS (ORDER BY total_loads_delivered DESC, customer_id)
)
