-- include: risk_profiles
SELECT truck_id, age_days / 365.0 AS truck_age_years,
       CAST(down_sum AS DOUBLE) / NULLIF(down_n, 0) AS avg_downtime_hours,
       CAST(util_sum AS DOUBLE) / NULLIF(util_n, 0) AS avg_utilization_rate
FROM truck_profiles
