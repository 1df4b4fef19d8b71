-- include: distinct_sources
SELECT CASE grouping(make, model_year) WHEN 0 THEN 'make_year' WHEN 1 THEN 'make' ELSE 'total' END AS level,
       make, model_year, count(*) AS repairs, CAST(COALESCE(sum(total_cost), 0) AS DOUBLE) AS repair_cost
FROM (SELECT upper(trim(t.make)) AS make, t.model_year, r.total_cost
      FROM repairs r JOIN trucks t ON r.truck_id = t.truck_id WHERE r.known_truck)
GROUP BY ROLLUP (make, model_year)
