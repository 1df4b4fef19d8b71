-- include: distinct_sources
, listed AS (
    SELECT t.model_year,
           coalesce((SELECT sum(total_cost) FROM repairs r WHERE r.truck_id = t.truck_id), 0)
           + coalesce((SELECT sum(incident_cost) FROM safety_incidents i WHERE i.truck_id = t.truck_id AND lower(trim(i.incident_type)) = 'equipment damage'), 0) AS cost,
           coalesce((SELECT sum(actual_distance_miles) FROM trips p WHERE p.truck_id = t.truck_id), 0) AS miles
    FROM trucks t WHERE t.model_year IS NOT NULL
), plans AS (
    SELECT y.model_year, count(*) FILTER (l.model_year <= y.model_year) AS trucks_retired,
           sum(l.cost) FILTER (l.model_year <= y.model_year) AS retired_cost, sum(l.miles) FILTER (l.model_year <= y.model_year) AS retired_miles,
           sum(l.cost) FILTER (l.model_year > y.model_year) AS kept_cost, nullif(sum(l.miles) FILTER (l.model_year > y.model_year), 0) AS kept_miles
    FROM (SELECT DISTINCT model_year FROM listed) y, listed l GROUP BY y.model_year
)
SELECT model_year, trucks_retired, retired_cost, retired_miles, round(kept_cost * 10000 / kept_miles) / 10000 AS kept_cost_per_mile,
       round((retired_cost - retired_miles * (kept_cost / kept_miles)) * 100) / 100 AS savings
FROM plans
