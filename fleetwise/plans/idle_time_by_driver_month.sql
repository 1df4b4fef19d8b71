SELECT driver_id, strftime(dispatch_date, '%Y-%m') AS report_month, count(*) AS trips,
       CAST(COALESCE(sum(idle_time_hours), 0) AS DOUBLE) AS idle_hours,
       round(CAST(sum(idle_time_hours) FILTER (WHERE idle_time_hours IS NOT NULL AND actual_duration_hours IS NOT NULL) AS DOUBLE)
             * 10000 / NULLIF(CAST(sum(actual_duration_hours) FILTER (WHERE idle_time_hours IS NOT NULL
                                                                         AND actual_duration_hours IS NOT NULL) AS DOUBLE), 0)) / 100
           AS idle_share_pct
FROM trips WHERE driver_id IS NOT NULL GROUP BY 1, 2
