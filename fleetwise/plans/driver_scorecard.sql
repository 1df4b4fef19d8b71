-- include: current_events
SELECT d.driver_id,
       COALESCE(tp.trips, 0) AS trips,
       CAST(COALESCE(tp.miles, 0) AS DOUBLE) AS miles,
       COALESCE(dl.n, 0) AS deliveries,
       round(dl.nt * 10000.0 / NULLIF(dl.n, 0)) / 100 AS on_time_pct,
       COALESCE(i.n, 0) AS incidents,
       COALESCE(i.nf, 0) AS at_fault_incidents,
       CAST(date_diff('day', d.hire_date, DATE '{as_of_date}') AS INTEGER) AS tenure_days
FROM drivers d
LEFT JOIN (SELECT driver_id, count(*) AS trips, sum(actual_distance_miles) AS miles FROM trips GROUP BY 1) tp
       ON d.driver_id = tp.driver_id
LEFT JOIN (SELECT tr.driver_id, count(*) AS n, count(*) FILTER (WHERE e.on_time_flag = 'True') AS nt
           FROM current_deliveries e JOIN trips tr ON e.trip_id = tr.trip_id GROUP BY 1) dl ON d.driver_id = dl.driver_id
LEFT JOIN (SELECT driver_id, count(*) AS n, count(*) FILTER (WHERE at_fault) AS nf FROM safety_incidents GROUP BY 1) i
       ON d.driver_id = i.driver_id
