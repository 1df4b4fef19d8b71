-- include: distinct_sources
SELECT t.model_year, count(*) AS truck_count, CAST(COALESCE(sum(c.cost), 0) AS DOUBLE) AS repair_cost,
       round(CAST((COALESCE(sum(c.cost), 0)) * 10000 AS DOUBLE) / NULLIF(CAST(sum(sum(c.cost)) OVER () AS DOUBLE), 0)) / 100
           AS repair_cost_share_pct
FROM trucks t
LEFT JOIN (SELECT truck_id, sum(total_cost) AS cost FROM repairs WHERE known_truck GROUP BY 1) c ON t.truck_id = c.truck_id
GROUP BY t.model_year
