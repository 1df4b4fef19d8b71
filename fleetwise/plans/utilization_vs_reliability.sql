-- include: current_events
SELECT COALESCE(u.report_month, e.report_month) AS report_month,
       round(CAST((u.su) * 100 AS DOUBLE) * 100 / NULLIF(u.nu, 0)) / 100 AS fleet_utilization_pct,
       round(e.nt * 10000.0 / NULLIF(e.ne, 0)) / 100 AS on_time_delivery_rate_pct
FROM (
    SELECT strftime(metric_month, '%Y-%m') AS report_month,
           sum(CASE WHEN utilization_rate > 1 THEN 1 WHEN utilization_rate < 0 THEN 0 ELSE utilization_rate END) AS su,
           count(utilization_rate) AS nu
    FROM truck_utilization_metrics GROUP BY 1
) u
FULL OUTER JOIN (
    SELECT strftime(scheduled_datetime, '%Y-%m') AS report_month, count(*) AS ne,
           count(*) FILTER (WHERE on_time_flag = 'True') AS nt
    FROM current_events GROUP BY 1
) e ON u.report_month = e.report_month
