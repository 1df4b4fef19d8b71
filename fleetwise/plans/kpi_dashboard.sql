-- include: current_events
-- include: distinct_sources
SELECT
    (SELECT round(count(*) FILTER (WHERE on_time_flag = 'True') * 10000.0 / NULLIF(count(*), 0)) / 100 FROM current_events)
        AS on_time_delivery_rate_pct,
    (SELECT round(sum(delay_minutes) * 10.0 / NULLIF(count(delay_minutes), 0)) / 10 FROM current_all
      WHERE on_time_flag = 'False') AS avg_late_delivery_minutes,
    (SELECT round(CAST((sum(CASE WHEN utilization_rate > 1 THEN 1 WHEN utilization_rate < 0 THEN 0 ELSE utilization_rate END)
                      ) * 10000 AS DOUBLE) / NULLIF(count(utilization_rate), 0)) / 100
       FROM truck_utilization_metrics) AS fleet_utilization_pct,
    (SELECT round(CAST((sum(CASE WHEN downtime_hours > 24 THEN 24 ELSE downtime_hours END)) * 10000 AS DOUBLE)
                  / NULLIF(24 * count(downtime_hours), 0)) / 100
       FROM truck_utilization_metrics) AS fleet_downtime_pct,
    (SELECT round(CAST((sum(m.maintenance_cost)) * 100 AS DOUBLE) / NULLIF(count(DISTINCT m.truck_id), 0)) / 100
       FROM truck_utilization_metrics m JOIN trucks t ON m.truck_id = t.truck_id
      WHERE m.maintenance_cost > 0) AS avg_maintenance_cost_per_truck,
    (SELECT count(*) FROM safety_incidents
      WHERE CASE WHEN regexp_full_match(incident_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(incident_date AS TIMESTAMP) END >= DATE '{as_of_date}' - INTERVAL 30 DAY)
        AS monthly_safety_incidents,
    (SELECT round(CAST(sum(total_cost) * 100 AS DOUBLE) / NULLIF(CAST(sum(gallons) AS DOUBLE), 0)) / 100 FROM fuel)
        AS avg_fuel_cost_per_gallon,
    (SELECT round(CAST((sum(total_cost)) * 100 AS DOUBLE) / NULLIF(count(DISTINCT truck_id), 0)) / 100 FROM repairs
      WHERE known_truck AND maintenance_date >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY)
        AS avg_maintenance_cost_per_truck_90d,
    (SELECT round(CAST((sum(on_time_delivery_rate)) * 100 AS DOUBLE) / NULLIF(count(on_time_delivery_rate), 0)) / 100
       FROM driver_monthly_metrics) AS avg_driver_on_time_rate,
    (SELECT round((count(*) FILTER (WHERE on_time_flag = 'True') * 100.0
                   + (count(*) - count(*) FILTER (WHERE on_time_flag = 'True')) * 80.0) * 100 / NULLIF(count(*), 0)) / 100
       FROM current_events) AS estimated_customer_satisfaction_pct
