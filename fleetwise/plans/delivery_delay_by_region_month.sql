-- include: current_events
SELECT r.region, strftime(e.scheduled_datetime, '%Y-%m') AS report_month,
       count(*) AS deliveries,
       count(*) FILTER (WHERE e.on_time_flag IS DISTINCT FROM 'True') AS late_deliveries,
       round(sum(e.delay_minutes) * 10.0 / NULLIF(count(e.delay_minutes), 0)) / 10 AS avg_delay_minutes
FROM current_deliveries e JOIN loads l ON e.load_id = l.load_id JOIN routes r ON l.route_id = r.route_id
GROUP BY 1, 2
