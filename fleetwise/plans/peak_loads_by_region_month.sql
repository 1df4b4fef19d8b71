-- include: current_events
-- At each pickup and at each month's start, the loads under way are counted anew.
, spans AS (
    SELECT r.region, e.* FROM (
        SELECT load_id, min(actual_datetime) FILTER (event_type = 'Pickup') AS s, min(actual_datetime) FILTER (event_type = 'Delivery') AS e
        FROM current_events GROUP BY load_id
    ) e JOIN loads l ON e.load_id = l.load_id JOIN routes r ON l.route_id = r.route_id
    WHERE e.s < e.e
), months AS (
    SELECT DISTINCT region, unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS m FROM spans
), moments AS (
    SELECT region, m, m AS t FROM months UNION SELECT region, date_trunc('month', s), s FROM spans
), counts AS (
    SELECT o.region, o.m, o.t, count(x.s) AS n FROM moments o LEFT JOIN spans x ON x.region = o.region AND x.s <= o.t AND x.e > o.t GROUP BY ALL
), peaks AS (
    SELECT region, m, max(n) AS peak_loads, arg_min(t, (-n, t)) AS peak_start FROM counts GROUP BY ALL HAVING max(n) > 0
)
SELECT p.region, strftime(p.m, '%Y-%m') AS report_month, p.peak_loads, p.peak_start,
       round(sum(epoch_us(least(x.e, p.m + INTERVAL 1 MONTH)) - epoch_us(greatest(x.s, p.m))) * 100.0
             / (epoch_us(p.m + INTERVAL 1 MONTH) - epoch_us(p.m))) / 100 AS avg_loads
FROM peaks p JOIN spans x ON x.region = p.region AND x.s < p.m + INTERVAL 1 MONTH AND x.e > p.m
GROUP BY p.region, p.m, p.peak_loads, p.peak_start
