-- include: fleet_scores
SELECT
    CASE WHEN count(CASE WHEN c IS NOT NULL AND u IS NOT NULL THEN 1 END) >= 2
              AND var_pop(CASE WHEN u IS NOT NULL THEN CAST(c AS DOUBLE) END) > 0
              AND var_pop(CASE WHEN c IS NOT NULL THEN CAST(u AS DOUBLE) END) > 0
         THEN corr(CAST(c AS DOUBLE), CAST(u AS DOUBLE)) END AS cost_utilization_corr,
    CASE WHEN count(c) >= 2 AND var_pop(CAST(c AS DOUBLE)) > 0
              AND var_pop(CASE WHEN c IS NOT NULL THEN performance_score END) > 0
         THEN corr(CAST(c AS DOUBLE), CASE WHEN c IS NOT NULL THEN performance_score END) END AS cost_score_corr,
    count(CASE WHEN c IS NOT NULL AND u IS NOT NULL THEN 1 END) AS pairs_utilization,
    count(c) AS pairs_score
FROM tiers
