-- include: current_events
SELECT l.load_id,
       COALESCE(c.pickup_events, 0) AS pickup_events,
       COALESCE(c.delivery_events_count, 0) AS delivery_events_count,
       COALESCE(c.other_events, 0) AS other_events,
       COALESCE(c.completed_deliveries, 0) AS completed_deliveries,
       CASE WHEN c.load_id IS NULL THEN 'no_events'
            WHEN c.pickup_events = 0 THEN 'missing_pickup'
            WHEN c.completed_deliveries = 0 THEN 'missing_delivery'
            ELSE 'complete' END AS status
FROM loads l
LEFT JOIN (
    SELECT load_id,
           count(*) FILTER (WHERE event_type = 'Pickup') AS pickup_events,
           count(*) FILTER (WHERE event_type = 'Delivery') AS delivery_events_count,
           count(*) FILTER (WHERE event_type IN ('In Transit', 'Exception')) AS other_events,
           count(*) FILTER (WHERE event_type = 'Delivery' AND actual_datetime IS NOT NULL) AS completed_deliveries
    FROM current_events GROUP BY load_id
) c ON l.load_id = c.load_id
