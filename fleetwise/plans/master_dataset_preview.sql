-- include: current_events
-- include: distinct_sources
-- include: fleet_scores
-- include: risk_profiles
-- include: truck_costs
-- include: master_parts
-- include: dashboard_rows
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM dashboard
WINDOW w AS (ORDER BY load_id NULLS FIRST, trip_id NULLS FIRST, truck_id NULLS FIRST, driver_id NULLS FIRST,
             customer_id NULLS FIRST, truck_performance_score NULLS FIRST, performance_tier NULLS FIRST,
             delivery_risk_score NULLS FIRST, on_time_flag NULLS FIRST, actual_distance_miles NULLS FIRST,
             actual_duration_hours NULLS FIRST, idle_time_hours NULLS FIRST, fuel_gallons_used NULLS FIRST,
             average_mpg NULLS FIRST, estimated_cost_per_mile NULLS FIRST, activity_date NULLS FIRST,
             activity_month NULLS FIRST, activity_year NULLS FIRST)
QUALIFY row_number() OVER w <= 10
