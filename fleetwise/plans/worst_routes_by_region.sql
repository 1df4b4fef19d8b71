-- include: current_events
SELECT region, CAST(rank AS INTEGER) AS rank, route_id, deliveries,
       round(late * 10000.0 / deliveries) / 100 AS late_share_pct
FROM (
    SELECT region, route_id, deliveries, late,
           row_number() OVER (PARTITION BY region ORDER BY late * 1.0 / deliveries DESC, route_id) AS rank
    FROM (
        SELECT r.region, r.route_id, count(*) AS deliveries,
               count(*) FILTER (WHERE e.on_time_flag IS DISTINCT FROM 'True') AS late
        FROM current_deliveries e JOIN loads l ON e.load_id = l.load_id JOIN routes r ON l.route_id = r.route_id
        GROUP BY 1, 2
    ) WHERE deliveries >= 20
) WHERE rank <= 5
