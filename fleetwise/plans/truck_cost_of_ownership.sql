-- include: distinct_sources
SELECT t.truck_id,
       CAST(COALESCE(f.c, 0) AS DOUBLE) AS fuel_cost,
       CAST(COALESCE(r.c, 0) AS DOUBLE) AS repair_cost,
       CAST(COALESCE(i.c, 0) AS DOUBLE) AS incident_cost,
       CAST(COALESCE(m.c, 0) AS DOUBLE) AS trip_miles,
       round(CAST((COALESCE(f.c, 0) + COALESCE(r.c, 0) + COALESCE(i.c, 0)) * 10000 AS DOUBLE)
             / NULLIF(CAST(COALESCE(m.c, 0) AS DOUBLE), 0)) / 10000 AS cost_per_mile
FROM trucks t
LEFT JOIN (SELECT truck_id, sum(total_cost) AS c FROM fuel GROUP BY 1) f ON t.truck_id = f.truck_id
LEFT JOIN (SELECT truck_id, sum(total_cost) AS c FROM repairs GROUP BY 1) r ON t.truck_id = r.truck_id
LEFT JOIN (SELECT truck_id, sum(incident_cost) AS c FROM safety_incidents GROUP BY 1) i ON t.truck_id = i.truck_id
LEFT JOIN (SELECT truck_id, sum(actual_distance_miles) AS c FROM trips GROUP BY 1) m ON t.truck_id = m.truck_id
