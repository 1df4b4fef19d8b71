-- include: current_events
-- include: risk_profiles
SELECT CAST(floor(total_exact * 20) AS DOUBLE) / 20 AS band_low,
       count(*) AS deliveries,
       count(*) FILTER (WHERE on_time_flag = 0) AS late_deliveries,
       round(count(*) FILTER (WHERE on_time_flag = 0) * 10000.0 / count(*)) / 100 AS late_rate_pct,
       round(CAST((sum(total_exact)) * 10000 AS DOUBLE) / count(*)) / 10000 AS avg_risk_score
FROM scored
GROUP BY floor(total_exact * 20)
