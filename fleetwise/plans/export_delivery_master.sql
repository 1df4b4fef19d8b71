-- include: current_events
-- include: distinct_sources
-- include: risk_profiles
-- include: truck_costs
-- include: truck_tiers
-- include: master_parts
-- include: per_delivery_rows
SELECT * FROM per_delivery
