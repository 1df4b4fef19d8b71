-- include: current_events
SELECT l.customer_id, strftime(e.scheduled_datetime, '%Y-%m') AS report_month,
       count(*) AS deliveries,
       count(*) FILTER (WHERE e.on_time_flag = 'True') AS on_time,
       round(count(*) FILTER (WHERE e.on_time_flag = 'True') * 10000.0 / count(*)) / 100 AS on_time_pct
FROM current_deliveries e JOIN loads l ON e.load_id = l.load_id
GROUP BY 1, 2
