-- Shared definitions: deliveries widened with trip and load columns.
widened AS (
    SELECT e.event_id, e.load_id, tr.trip_id, tr.truck_id, tr.driver_id, l.customer_id, e.on_time_flag,
           CAST(tr.actual_distance_miles AS DOUBLE) AS actual_distance_miles,
           CAST(tr.actual_duration_hours AS DOUBLE) AS actual_duration_hours,
           CAST(tr.idle_time_hours AS DOUBLE) AS idle_time_hours,
           CAST(tr.fuel_gallons_used AS DOUBLE) AS fuel_gallons_used,
           CAST(tr.average_mpg AS DOUBLE) AS average_mpg,
           CAST(e.actual_datetime AS DATE) AS activity_date,
           strftime(e.actual_datetime, '%B') AS activity_month,
           CAST(year(e.actual_datetime) AS INTEGER) AS activity_year
    FROM current_deliveries e
    LEFT JOIN trips tr ON e.trip_id = tr.trip_id
    LEFT JOIN loads l ON e.load_id = l.load_id
)
