-- include: fleet_scores
SELECT CAST(row_number() OVER w AS INTEGER) AS position,
       truck_id, make, model_year, utilization_rate, downtime_hours, maintenance_cost, performance_score, performance_tier
FROM tiers
WINDOW w AS (ORDER BY performance_score DESC, truck_id ASC NULLS FIRST, make ASC NULLS FIRST, model_year ASC NULLS FIRST,
             utilization_rate ASC NULLS FIRST, downtime_hours ASC NULLS FIRST, maintenance_cost ASC NULLS FIRST,
             performance_tier ASC NULLS FIRST)
QUALIFY row_number() OVER w <= 10
