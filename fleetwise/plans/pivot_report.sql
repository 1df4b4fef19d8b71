-- include: current_events
-- include: distinct_sources
-- include: risk_profiles
-- include: truck_costs
-- include: truck_tiers
-- include: master_parts
-- include: per_delivery_rows
SELECT activity_year,
       count(*) FILTER (WHERE performance_tier = 'A: High Performer') AS tier_a,
       count(*) FILTER (WHERE performance_tier = 'B: Standard') AS tier_b,
       count(*) FILTER (WHERE performance_tier = 'C: Needs Attention') AS tier_c,
       count(*) FILTER (WHERE performance_tier IS NULL) AS no_tier
FROM per_delivery GROUP BY activity_year
