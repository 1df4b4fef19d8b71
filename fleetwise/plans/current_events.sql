-- Shared definitions: typed tracking messages and the current version of each event.
typed_events AS (
    SELECT DISTINCT event_id, load_id, trip_id, event_type, scheduled_datetime, actual_datetime, on_time_flag, recorded_at
    FROM (
        SELECT
            event_id,
            load_id,
            trip_id,
            CASE lower(trim(event_type))
                WHEN 'pickup' THEN 'Pickup'
                WHEN 'delivery' THEN 'Delivery'
                WHEN 'in transit' THEN 'In Transit'
                WHEN 'exception' THEN 'Exception'
            END AS event_type,
            CASE WHEN regexp_full_match(scheduled_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(scheduled_datetime AS TIMESTAMP) END AS scheduled_datetime,
            CASE WHEN regexp_full_match(actual_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(actual_datetime AS TIMESTAMP) END AS actual_datetime,
            actual_datetime AS raw_actual,
            CASE lower(trim(on_time_flag)) WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS on_time_flag,
            recorded_at
        FROM delivery_events
    ) t
    WHERE scheduled_datetime IS NOT NULL
      AND event_type IS NOT NULL
      AND (raw_actual IS NULL OR actual_datetime IS NOT NULL)
),
current_events AS (
    SELECT event_id, load_id, trip_id, event_type, scheduled_datetime, actual_datetime, on_time_flag, recorded_at, version_count
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC) AS rn,
               count(*) OVER (PARTITION BY event_id) AS version_count
        FROM typed_events
    ) v
    WHERE rn = 1
),
current_deliveries AS (
    SELECT *,
           CASE WHEN actual_datetime IS NULL THEN NULL
                ELSE sign(epoch_us(actual_datetime) - epoch_us(scheduled_datetime))
                     * (abs(epoch_us(actual_datetime) - epoch_us(scheduled_datetime)) // 60000000) END AS delay_minutes
    FROM current_events
    WHERE event_type = 'Delivery'
),
current_all AS (
    SELECT *,
           CASE WHEN actual_datetime IS NULL THEN NULL
                ELSE sign(epoch_us(actual_datetime) - epoch_us(scheduled_datetime))
                     * (abs(epoch_us(actual_datetime) - epoch_us(scheduled_datetime)) // 60000000) END AS delay_minutes
    FROM current_events
)
