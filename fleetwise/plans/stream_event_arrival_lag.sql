-- include: current_events
SELECT CAST(recorded_at AS DATE) AS arrival_date,
       count(*) AS messages,
       count(actual_datetime) AS with_actual,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(actual_datetime) > 86400000000) AS late_messages,
       round(max(epoch_us(recorded_at) - epoch_us(actual_datetime)) / 36000000.0) / 100 AS max_lag_hours
FROM typed_events
GROUP BY 1
