-- Shared definitions: the scored truck-periods of the tier view.
-- score in tenths = round(1000 x (84 u + 168 (0.3 + points) - 0.3 d) / 168)
tiered AS (
    SELECT t.truck_id, t.make, t.model_year,
           m.utilization_rate, m.downtime_hours, m.maintenance_cost,
           round(CAST((84 * COALESCE(m.utilization_rate, 0)
                      + 168 * (0.3 + CASE WHEN m.maintenance_cost IS NULL OR m.maintenance_cost = 0 THEN 0.20
                                          WHEN m.maintenance_cost < 1000 THEN 0.15
                                          WHEN m.maintenance_cost < 5000 THEN 0.10
                                          ELSE 0.05 END)
                      - 0.3 * COALESCE(m.downtime_hours, 0)) * 1000 AS DOUBLE) / 168) AS score_tenths
    FROM trucks t LEFT JOIN truck_utilization_metrics m ON t.truck_id = m.truck_id
),
tiers AS (
    SELECT truck_id, make, model_year,
           CAST(utilization_rate AS DOUBLE) AS utilization_rate,
           CAST(downtime_hours AS DOUBLE) AS downtime_hours,
           CAST(maintenance_cost AS DOUBLE) AS maintenance_cost,
           score_tenths / 10.0 AS performance_score,
           CASE WHEN score_tenths >= 800 THEN 'A: High Performer'
                WHEN score_tenths >= 600 THEN 'B: Standard'
                ELSE 'C: Needs Attention' END AS performance_tier,
           score_tenths, utilization_rate AS u, downtime_hours AS d, maintenance_cost AS c
    FROM tiered
)
