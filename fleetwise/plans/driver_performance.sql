-- include: risk_profiles
SELECT driver_id, hire_date, CAST(historical_on_time_rate AS DOUBLE) AS historical_on_time_rate, safety_incidents_count
FROM driver_profiles
