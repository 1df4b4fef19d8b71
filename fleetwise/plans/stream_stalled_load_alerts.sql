-- include: current_events
, pickups AS (
    SELECT load_id, trip_id, actual_datetime AS pickup_time, greatest(actual_datetime + INTERVAL 96 HOUR, recorded_at) AS alert_at
    FROM typed_events WHERE event_type = 'Pickup' AND actual_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY recorded_at, event_id) = 1
)
SELECT * FROM pickups p
WHERE alert_at <= (SELECT max(recorded_at) FROM typed_events)
  AND NOT EXISTS (SELECT 1 FROM typed_events d WHERE d.load_id = p.load_id AND d.event_type = 'Delivery'
                  AND d.actual_datetime IS NOT NULL AND d.recorded_at <= p.alert_at)
