-- include: current_events
, events AS (
    SELECT event_id, load_id, event_type, coalesce(on_time_flag <> 'True', true) AS late, site_id
    FROM current_events LEFT JOIN stop_sites USING (event_id) WHERE event_type IN ('Pickup', 'Delivery')
), late_arrivals AS (
    SELECT * FROM events WHERE late AND event_type = 'Delivery'
)
SELECT site_id,
       count(*) FILTER (event_type = 'Pickup') AS pickups,
       count(*) FILTER (event_type = 'Pickup' AND late) AS late_pickups,
       count(*) FILTER (event_type = 'Delivery') AS deliveries,
       count(*) FILTER (event_type = 'Delivery' AND late) AS late_deliveries,
       count(*) FILTER (event_type = 'Delivery' AND late
                        AND load_id IN (SELECT load_id FROM events WHERE late AND event_type = 'Pickup')) AS late_from_origin,
       count(*) FILTER (event_type = 'Delivery' AND late
                        AND load_id NOT IN (SELECT load_id FROM events WHERE late AND event_type = 'Pickup')) AS late_at_destination,
       coalesce(any_value(n), 0) AS late_deliveries_caused
FROM events LEFT JOIN (
    SELECT p.site_id, count(DISTINCT d.event_id) AS n
    FROM events p JOIN late_arrivals d USING (load_id) WHERE p.late AND p.event_type = 'Pickup' GROUP BY p.site_id
) USING (site_id)
WHERE site_id IS NOT NULL
GROUP BY site_id
