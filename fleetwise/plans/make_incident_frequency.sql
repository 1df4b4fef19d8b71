SELECT upper(trim(t.make)) AS make, count(*) AS truck_count, COALESCE(sum(i.n), 0) AS incident_count,
       round(COALESCE(sum(i.n), 0) * 100.0 / count(*)) / 100 AS incidents_per_truck
FROM trucks t LEFT JOIN (SELECT truck_id, count(*) AS n FROM safety_incidents GROUP BY 1) i ON t.truck_id = i.truck_id
GROUP BY 1
