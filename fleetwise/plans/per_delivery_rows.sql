-- Shared definitions: one widened row per delivery event.
per_delivery AS (
    SELECT w.event_id, w.load_id, w.trip_id, w.truck_id, w.driver_id, w.customer_id,
           k.performance_score AS truck_performance_score, k.performance_tier,
           r.total_risk_score AS delivery_risk_score, w.on_time_flag,
           w.actual_distance_miles, w.actual_duration_hours, w.idle_time_hours, w.fuel_gallons_used, w.average_mpg,
           x.estimated_cost_per_mile, w.activity_date, w.activity_month, w.activity_year
    FROM widened w
    LEFT JOIN truck_tiers k ON w.truck_id = k.truck_id
    LEFT JOIN risk_rows r ON w.event_id = r.event_id
    LEFT JOIN economics_per_truck x ON w.truck_id = x.truck_id
)
