-- include: current_events
SELECT event_id, load_id, trip_id, scheduled_datetime, actual_datetime, delay_minutes, recorded_at AS alert_recorded_at
FROM (
    SELECT *,
           sign(epoch_us(actual_datetime) - epoch_us(scheduled_datetime))
               * (abs(epoch_us(actual_datetime) - epoch_us(scheduled_datetime)) // 60000000) AS delay_minutes,
           row_number() OVER (PARTITION BY event_id ORDER BY recorded_at) AS rn
    FROM typed_events
    WHERE event_type = 'Delivery'
      AND actual_datetime IS NOT NULL
      AND sign(epoch_us(actual_datetime) - epoch_us(scheduled_datetime))
          * (abs(epoch_us(actual_datetime) - epoch_us(scheduled_datetime)) // 60000000) > 120
)
WHERE rn = 1
