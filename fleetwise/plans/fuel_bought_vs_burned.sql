-- include: distinct_sources
, moves AS (
    SELECT truck_id, strftime(purchase_time, '%Y-%m') AS report_month, gallons AS bought, 0 AS burned FROM fuel
    UNION ALL
    SELECT truck_id, strftime(dispatch_date, '%Y-%m'), 0, fuel_gallons_used FROM trips
), months AS (
    SELECT truck_id, report_month, coalesce(sum(bought), 0) AS bought, coalesce(sum(burned), 0) AS burned FROM moves GROUP BY ALL
)
SELECT truck_id, report_month, CAST(bought AS DOUBLE) AS gallons_bought, CAST(burned AS DOUBLE) AS gallons_burned,
       CAST(bought - burned AS DOUBLE) AS gap_gallons,
       CAST(sum(bought - burned) OVER (PARTITION BY truck_id ORDER BY report_month) AS DOUBLE) AS running_gap_gallons
FROM months
