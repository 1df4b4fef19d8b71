WITH days AS (
    SELECT driver_id, dispatch_date, count(*) AS trips,
           count(*) FILTER (WHERE actual_duration_hours IS NULL) AS trips_without_hours,
           COALESCE(sum(actual_duration_hours), 0) AS on_duty,
           COALESCE(sum(actual_duration_hours - least(COALESCE(idle_time_hours, 0), actual_duration_hours)), 0) AS driving,
           date_diff('day', DATE '1970-01-01', dispatch_date) AS day_number
    FROM trips WHERE driver_id IS NOT NULL GROUP BY driver_id, dispatch_date
), rolled AS (
    SELECT *,
           sum(on_duty) OVER (PARTITION BY driver_id ORDER BY day_number RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS on_duty_7,
           sum(on_duty) OVER (PARTITION BY driver_id ORDER BY day_number RANGE BETWEEN 7 PRECEDING AND CURRENT ROW) AS on_duty_8
    FROM days
)
SELECT driver_id, dispatch_date, trips, trips_without_hours,
       CAST(on_duty AS DOUBLE) AS on_duty_hours, CAST(driving AS DOUBLE) AS driving_hours,
       CAST(on_duty_7 AS DOUBLE) AS on_duty_7_day_hours, CAST(on_duty_8 AS DOUBLE) AS on_duty_8_day_hours,
       on_duty_7 > 60 AS over_7_day_limit, on_duty_8 > 70 AS over_8_day_limit
FROM rolled
