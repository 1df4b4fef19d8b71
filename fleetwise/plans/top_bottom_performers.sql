-- include: fleet_scores
SELECT * FROM (
    SELECT 'TOP 5 PERFORMERS' AS category,
           CAST(row_number() OVER (ORDER BY performance_score DESC, truck_id NULLS FIRST, make NULLS FIRST,
                model_year NULLS FIRST, utilization_rate NULLS FIRST, performance_tier NULLS FIRST) AS INTEGER) AS position,
           truck_id, make, model_year, performance_score, utilization_rate, performance_tier
    FROM tiers
) WHERE position <= 5
UNION ALL
SELECT * FROM (
    SELECT 'BOTTOM 5 PERFORMERS' AS category,
           CAST(row_number() OVER (ORDER BY performance_score ASC, truck_id NULLS FIRST, make NULLS FIRST,
                model_year NULLS FIRST, utilization_rate NULLS FIRST, performance_tier NULLS FIRST) AS INTEGER) AS position,
           truck_id, make, model_year, performance_score, utilization_rate, performance_tier
    FROM tiers
    WHERE performance_score > 0
) WHERE position <= 5
