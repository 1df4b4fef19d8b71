-- include: current_events
, run AS (
    SELECT l.route_id, strftime(t.dispatch_date, '%Y-%m') AS report_month, count(DISTINCT t.trip_id) AS trips
    FROM current_deliveries e JOIN loads l USING (load_id) JOIN trips t ON t.trip_id = e.trip_id
    GROUP BY ALL
), planned AS (
    SELECT route_id, strftime(plan_month, '%Y-%m') AS report_month, CAST(sum(planned_trips) AS BIGINT) AS planned_trips
    FROM lane_capacity GROUP BY ALL
)
SELECT r.route_id, report_month, r.origin_city, r.destination_city, r.region, coalesce(trips, 0) AS trips, planned_trips,
       planned_trips - coalesce(trips, 0) AS spare_trips,
       CASE WHEN planned_trips > 0 THEN round(coalesce(trips, 0) * 10000.0 / planned_trips) / 100 END AS utilization_pct
FROM run FULL JOIN planned USING (route_id, report_month) JOIN routes r USING (route_id)
