-- include: current_events
-- include: risk_profiles
SELECT row_number() OVER (ORDER BY total_risk_score, event_id NULLS FIRST, load_id NULLS FIRST,
           customer_id NULLS FIRST, scheduled_datetime NULLS FIRST, actual_datetime NULLS FIRST,
           on_time_flag NULLS FIRST, order_ID NULLS FIRST, time_of_day_risk NULLS FIRST, driver_risk NULLS FIRST,
           truck_risk NULLS FIRST, route_distance_risk NULLS FIRST, seasonal_risk NULLS FIRST) AS position,
       *
FROM risk_rows
