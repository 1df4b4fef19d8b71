-- include: current_events
-- include: risk_profiles
-- Every subset of a delivery's conditions is listed.
, conditions AS (
    SELECT s.event_id, s.on_time_flag, list_filter([
        'time_of_day_risk=' || CAST(s.time_of_day_risk AS DOUBLE), 'driver_risk=' || CAST(s.driver_risk AS DOUBLE), 'truck_risk=' || CAST(s.truck_risk AS DOUBLE),
        'route_distance_risk=' || CAST(s.route_distance_risk AS DOUBLE), 'seasonal_risk=' || CAST(s.seasonal_risk AS DOUBLE),
        'region=' || r.region, 'make=' || upper(trim(t.make))], lambda x: x IS NOT NULL) AS held
    FROM scored s JOIN routes r ON s.route_id = r.route_id
    JOIN current_deliveries e ON s.event_id = e.event_id JOIN trips p ON e.trip_id = p.trip_id LEFT JOIN trucks t ON p.truck_id = t.truck_id
), subsets AS (
    SELECT event_id, on_time_flag, list_aggregate(list_filter(held, lambda x, i: (n >> (i - 1)) & 1 = 1), 'string_agg', '; ') AS conditions
    FROM conditions, range(1, 128) numbers(n) WHERE n < (1 << len(held))
), totals AS (
    SELECT count(*) AS n, count(*) FILTER (on_time_flag = 0) AS late FROM conditions
)
SELECT conditions, count(*) AS deliveries, count(*) FILTER (on_time_flag = 0) AS late_deliveries,
       round(count(*) FILTER (on_time_flag = 0) * 10000.0 / count(*)) / 100 AS late_rate_pct,
       round(count(*) FILTER (on_time_flag = 0) * any_value(t.n) * 10000.0 / (count(*) * nullif(any_value(t.late), 0))) / 10000 AS lift
FROM subsets, totals t GROUP BY conditions HAVING count(*) * 100 >= any_value(t.n)
