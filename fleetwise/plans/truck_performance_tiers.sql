-- include: fleet_scores
SELECT truck_id, make, model_year, utilization_rate, downtime_hours, maintenance_cost, performance_score, performance_tier
FROM tiers
