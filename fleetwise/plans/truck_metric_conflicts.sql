SELECT truck_id, metric_month,
       count(*) AS report_count,
       count(DISTINCT (utilization_rate, downtime_hours, maintenance_cost)) AS distinct_versions,
       min(utilization_rate) AS min_utilization,
       max(utilization_rate) AS max_utilization
FROM truck_utilization_metrics
GROUP BY truck_id, metric_month
HAVING count(*) > 1
