-- include: fleet_scores
SELECT performance_tier,
       count(*) AS truck_count,
       round(count(*) * 10000.0 / sum(count(*)) OVER ()) / 100 AS percentage,
       round(CAST((sum(u)) * 1000 AS DOUBLE) / NULLIF(count(u), 0)) / 1000 AS avg_utilization,
       round(CAST((sum(d)) * 10 AS DOUBLE) / NULLIF(count(d), 0)) / 10 AS avg_downtime,
       round(CAST((sum(c)) * 100 AS DOUBLE) / NULLIF(count(c), 0)) / 100 AS avg_maintenance_cost,
       round(sum(score_tenths) / count(*)) / 10 AS avg_score
FROM tiers
GROUP BY performance_tier
