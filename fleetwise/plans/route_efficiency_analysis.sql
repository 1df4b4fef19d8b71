-- include: current_events
SELECT r.route_id, r.origin_city, r.destination_city, CAST(r.typical_distance_miles AS DOUBLE) AS planned_miles,
       count(*) AS trip_count,
       round(CAST((sum(p.actual_duration_hours)) * 600 AS DOUBLE) / NULLIF(count(p.actual_duration_hours), 0)) / 10
           AS avg_trip_minutes
FROM (
    SELECT DISTINCT l.route_id, tr.trip_id, tr.actual_duration_hours
    FROM current_deliveries e
    JOIN loads l ON e.load_id = l.load_id
    JOIN routes rr ON l.route_id = rr.route_id
    JOIN trips tr ON e.trip_id = tr.trip_id
) p
JOIN routes r ON p.route_id = r.route_id
GROUP BY r.route_id, r.origin_city, r.destination_city, r.typical_distance_miles
