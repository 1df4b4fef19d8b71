-- include: fleet_scores
SELECT performance_tier,
       round(CAST((sum(c)) * 100 AS DOUBLE) / NULLIF(count(c), 0)) / 100 AS avg_maintenance_cost,
       CAST(min(c) AS DOUBLE) AS min_maintenance_cost,
       CAST(max(c) AS DOUBLE) AS max_maintenance_cost,
       round(CAST((sum(u)) * 1000 AS DOUBLE) / NULLIF(count(u), 0)) / 1000 AS avg_utilization,
       round(avg(CASE WHEN c > 0 AND u IS NOT NULL
                      THEN round(CAST((u) * 1000 AS DOUBLE) / CAST(c AS DOUBLE), 8) END) * 1000) / 1000
           AS utilization_per_1000_dollars
FROM tiers
GROUP BY performance_tier
