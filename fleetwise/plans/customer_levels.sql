-- Shared definitions: per-customer event volume, on-time share and delay.
levels AS (
    SELECT l.customer_id,
           count(*) AS total_loads_delivered,
           round(count(*) FILTER (WHERE e.on_time_flag = 'True') * 10000.0 / count(*)) / 100 AS service_level_pct,
           round(sum(e.delay_minutes) * 10.0 / NULLIF(count(e.delay_minutes), 0)) / 10 AS avg_delay_for_customer
    FROM current_all e JOIN loads l ON e.load_id = l.load_id
    GROUP BY l.customer_id
    HAVING count(*) > 5
)
