-- include: current_events
SELECT date_trunc('hour', scheduled_datetime) AS window_start,
       date_trunc('hour', scheduled_datetime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS deliveries,
       count(*) FILTER (WHERE on_time_flag = 'True') AS on_time,
       round(count(*) FILTER (WHERE on_time_flag = 'True') * 10000.0 / count(*)) / 100 AS on_time_pct
FROM current_deliveries
GROUP BY 1, 2
