-- include: current_events
-- At either end of an arrival month, the versions in force are counted anew.
, versions AS (
    SELECT *, lead(recorded_at) OVER (PARTITION BY event_id ORDER BY recorded_at) AS replaced_at FROM typed_events
), arrival_months AS (
    SELECT DISTINCT date_trunc('month', recorded_at) AS first_day FROM typed_events
), counts AS (
    SELECT strftime(v.actual_datetime, '%Y-%m') AS report_month, strftime(m.first_day, '%Y-%m') AS arrival_month,
           count(*) FILTER (v.recorded_at < m.first_day AND coalesce(v.replaced_at >= m.first_day, true)) AS before,
           count(*) FILTER (v.recorded_at < m.first_day AND coalesce(v.replaced_at >= m.first_day, true) AND v.on_time_flag = 'True') AS before_on_time,
           count(*) FILTER (coalesce(v.replaced_at >= m.first_day + INTERVAL 1 MONTH, true)) AS after,
           count(*) FILTER (coalesce(v.replaced_at >= m.first_day + INTERVAL 1 MONTH, true) AND v.on_time_flag = 'True') AS after_on_time
    FROM versions v JOIN arrival_months m ON v.recorded_at < m.first_day + INTERVAL 1 MONTH
    WHERE v.event_type = 'Delivery'
    GROUP BY ALL
)
SELECT report_month, arrival_month, after - before AS deliveries_change, after_on_time - before_on_time AS on_time_change,
       after AS deliveries, after_on_time AS on_time_deliveries, round(after_on_time * 10000.0 / nullif(after, 0)) / 100 AS on_time_delivery_rate
FROM counts
WHERE after <> before OR after_on_time <> before_on_time
