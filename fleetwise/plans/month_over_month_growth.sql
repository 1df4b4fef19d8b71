-- include: current_events
-- include: monthly_trends
SELECT c.report_month,
       c.total_deliveries - p.total_deliveries AS deliveries_change,
       round((c.on_time_delivery_rate - p.on_time_delivery_rate) * 100) / 100 AS on_time_rate_change,
       c.monthly_incidents - p.monthly_incidents AS incidents_change,
       round((c.total_deliveries - p.total_deliveries) * 10000.0 / NULLIF(p.total_deliveries, 0)) / 100
           AS deliveries_pct_change
FROM trends c
LEFT JOIN trends p
       ON p.report_month = strftime(CAST(c.report_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE c.report_month IS NOT NULL
