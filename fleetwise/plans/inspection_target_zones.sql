-- include: current_events
, lanes AS (
    SELECT route_id, region, upper(trim(destination_city)) AS destination_city FROM routes
), runs AS (
    SELECT r.region, r.destination_city, count(DISTINCT t.trip_id) AS trips
    FROM current_deliveries e JOIN loads l ON e.load_id = l.load_id JOIN lanes r ON l.route_id = r.route_id JOIN trips t ON e.trip_id = t.trip_id
    GROUP BY ALL
), zones AS (
    SELECT r.*, count(i.incident_id) AS n, coalesce(sum(i.incident_cost), 0) AS cost
    FROM runs r LEFT JOIN (SELECT * FROM safety_incidents JOIN lanes USING (route_id) WHERE lower(trim(incident_type)) = 'dot violation') i
    ON r.region = i.region AND r.destination_city = i.destination_city
    GROUP BY ALL
), means AS (
    SELECT *, trips * (sum(n) OVER ()) / (sum(trips) OVER ()) AS mean FROM zones
), chances AS (
    SELECT *, CASE WHEN mean = 0 THEN CASE WHEN n = 0 THEN 1 ELSE 0 END
                   ELSE 1 - coalesce((SELECT sum(exp(i * ln(mean) - mean - lgamma(i + 1))) FROM range(0, 2000) x(i) WHERE i < n), 0) END AS p
    FROM means
), placed AS (
    SELECT *, count(*) OVER (ORDER BY p RANGE UNBOUNDED PRECEDING) * 0.05 / count(*) OVER () AS allowed FROM chances
)
SELECT region, destination_city, trips, n AS dot_violations, cost AS violation_cost, round(mean * 10000) / 10000 AS expected_violations,
       round(p, 6) AS chance_probability, coalesce(p <= (SELECT max(p) FROM placed WHERE p <= allowed), false) AS is_target
FROM placed
