-- include: current_events
-- include: distinct_sources
-- include: fleet_scores
-- include: risk_profiles
-- include: truck_costs
-- include: master_parts
-- include: dashboard_rows
SELECT * FROM dashboard
