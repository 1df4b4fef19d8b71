-- Shared definitions: the dashboard's wide rows as the original view joins them.
dashboard AS (
    SELECT w.load_id, w.trip_id, w.truck_id, w.driver_id, w.customer_id,
           k.performance_score AS truck_performance_score, k.performance_tier,
           r.total_risk_score AS delivery_risk_score, w.on_time_flag,
           w.actual_distance_miles, w.actual_duration_hours, w.idle_time_hours, w.fuel_gallons_used, w.average_mpg,
           x.estimated_cost_per_mile, w.activity_date, w.activity_month, w.activity_year
    FROM widened w
    LEFT JOIN tiers k ON w.truck_id = k.truck_id
    LEFT JOIN risk_rows r ON w.load_id = r.load_id
    LEFT JOIN economics x ON w.truck_id = x.truck_id
)
