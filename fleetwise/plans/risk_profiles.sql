-- Shared definitions: driver and truck profiles and the scored deliveries.
driver_profiles AS (
    SELECT d.driver_id, d.hire_date, r.rate_sum, COALESCE(r.rate_n, 0) AS rate_n,
           r.rate_sum / NULLIF(r.rate_n, 0) AS historical_on_time_rate,
           COALESCE(i.n, 0) AS safety_incidents_count
    FROM drivers d
    LEFT JOIN (SELECT driver_id, sum(on_time_delivery_rate) AS rate_sum, count(on_time_delivery_rate) AS rate_n
               FROM driver_monthly_metrics GROUP BY driver_id) r ON d.driver_id = r.driver_id
    LEFT JOIN (SELECT driver_id, count(DISTINCT incident_id) AS n FROM safety_incidents GROUP BY driver_id) i
           ON d.driver_id = i.driver_id
),
truck_profiles AS (
    SELECT t.truck_id,
           date_diff('day', t.acquisition_date, DATE '{as_of_date}') AS age_days,
           m.down_sum, COALESCE(m.down_n, 0) AS down_n, m.util_sum, COALESCE(m.util_n, 0) AS util_n
    FROM trucks t
    LEFT JOIN (SELECT truck_id, sum(downtime_hours) AS down_sum, count(downtime_hours) AS down_n,
                      sum(utilization_rate) AS util_sum, count(utilization_rate) AS util_n
               FROM truck_utilization_metrics GROUP BY truck_id) m ON t.truck_id = m.truck_id
),
scored_base AS (
    SELECT e.event_id, e.load_id, l.customer_id, l.route_id, e.scheduled_datetime, e.actual_datetime,
           CASE WHEN e.actual_datetime <= e.scheduled_datetime THEN 1 ELSE 0 END AS on_time_flag,
           e.load_id AS order_ID,
           CASE WHEN hour(e.scheduled_datetime) BETWEEN 7 AND 9 OR hour(e.scheduled_datetime) BETWEEN 16 AND 18
                THEN 0.7 ELSE 0.3 END AS time_of_day_risk,
           CASE WHEN date_diff('day', dp.hire_date, CAST(e.scheduled_datetime AS DATE)) < 90 THEN 0.8
                WHEN dp.rate_n > 0 AND dp.rate_sum < 0.8 * dp.rate_n THEN 0.6
                ELSE 0.2 END AS driver_risk,
           CASE WHEN tp.age_days > 1825 THEN 0.6
                WHEN tp.down_n > 0 AND tp.down_sum > 24 * tp.down_n THEN 0.7
                ELSE 0.3 END AS truck_risk,
           CASE WHEN r.typical_distance_miles > 500 THEN 0.8
                WHEN r.typical_distance_miles > 200 THEN 0.6
                WHEN r.typical_distance_miles > 50 THEN 0.4
                ELSE 0.3 END AS route_distance_risk,
           CASE WHEN month(e.scheduled_datetime) IN (12, 1, 2) THEN 0.7
                WHEN month(e.scheduled_datetime) IN (6, 7, 8) THEN 0.6
                ELSE 0.3 END AS seasonal_risk
    FROM current_deliveries e
    JOIN trips tr ON e.trip_id = tr.trip_id
    JOIN loads l ON e.load_id = l.load_id
    JOIN routes r ON l.route_id = r.route_id
    LEFT JOIN driver_profiles dp ON tr.driver_id = dp.driver_id
    LEFT JOIN truck_profiles tp ON tr.truck_id = tp.truck_id
),
scored AS (
    SELECT *, 0.1 * time_of_day_risk + 0.3 * driver_risk + 0.2 * truck_risk + 0.3 * route_distance_risk
              + 0.1 * seasonal_risk AS total_exact
    FROM scored_base
),
risk_rows AS (
    SELECT event_id, load_id, customer_id, scheduled_datetime, actual_datetime, on_time_flag, order_ID,
           CAST(time_of_day_risk AS DOUBLE) AS time_of_day_risk, CAST(driver_risk AS DOUBLE) AS driver_risk,
           CAST(truck_risk AS DOUBLE) AS truck_risk, CAST(route_distance_risk AS DOUBLE) AS route_distance_risk,
           CAST(seasonal_risk AS DOUBLE) AS seasonal_risk, CAST(total_exact AS DOUBLE) AS total_risk_score
    FROM scored
)
