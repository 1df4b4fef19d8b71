-- Shared definitions: one score and tier per truck from its mean metrics.
truck_means AS (
    SELECT truck_id, avg(utilization_rate) AS u, avg(downtime_hours) AS d,
           sum(maintenance_cost) AS sc, count(maintenance_cost) AS nc
    FROM truck_utilization_metrics GROUP BY truck_id
),
truck_tiers AS (
    SELECT truck_id, score_tenths / 10.0 AS performance_score,
           CASE WHEN score_tenths >= 800 THEN 'A: High Performer'
                WHEN score_tenths >= 600 THEN 'B: Standard'
                ELSE 'C: Needs Attention' END AS performance_tier
    FROM (
        SELECT t.truck_id,
               round((0.5 * COALESCE(CAST(m.u AS DOUBLE), 0)
                      + 0.3 * (1 - COALESCE(CAST(m.d AS DOUBLE), 0) / 168)
                      + CASE WHEN m.nc IS NULL OR m.nc = 0 OR m.sc = 0 THEN 0.20
                             WHEN m.sc < 1000 * m.nc THEN 0.15
                             WHEN m.sc < 5000 * m.nc THEN 0.10
                             ELSE 0.05 END) * 1000) AS score_tenths
        FROM trucks t LEFT JOIN truck_means m ON t.truck_id = m.truck_id
    )
)
