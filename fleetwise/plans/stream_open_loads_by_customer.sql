-- include: current_events
SELECT l.customer_id, count(*) AS open_loads, min(s.first_pickup) AS oldest_pickup
FROM (
    SELECT load_id,
           min(actual_datetime) FILTER (WHERE event_type = 'Pickup') AS first_pickup,
           count(*) FILTER (WHERE event_type = 'Pickup' AND actual_datetime IS NOT NULL) AS picked,
           count(*) FILTER (WHERE event_type = 'Delivery' AND actual_datetime IS NOT NULL) AS delivered
    FROM current_events GROUP BY load_id
) s JOIN loads l ON s.load_id = l.load_id
WHERE s.picked > 0 AND s.delivered = 0
GROUP BY l.customer_id
