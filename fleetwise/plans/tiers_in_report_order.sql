-- include: fleet_scores
, per_tier AS (
    SELECT performance_tier, count(*) AS truck_count,
           round(count(*) * 10000.0 / sum(count(*)) OVER ()) / 100 AS percentage,
           round(sum(score_tenths) / count(*)) / 10 AS avg_score,
           round(CAST(sum(c) * 100 AS DOUBLE) / nullif(count(c), 0)) / 100 AS avg_maintenance_cost,
           round(avg(CASE WHEN c > 0 AND u IS NOT NULL THEN round(CAST(u * 1000 AS DOUBLE) / CAST(c AS DOUBLE), 8) END) * 1000) / 1000
               AS utilization_per_1000_dollars
    FROM tiers GROUP BY performance_tier
)
SELECT row_number() OVER (ORDER BY performance_tier) AS position, *,
       row_number() OVER (ORDER BY avg_maintenance_cost DESC NULLS LAST, performance_tier) AS cost_position
FROM per_tier ORDER BY position
