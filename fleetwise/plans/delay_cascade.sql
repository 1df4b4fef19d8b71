-- include: current_events
SELECT previous_late, count(*) AS pairs, count(*) FILTER (WHERE late) AS next_late,
       round(count(*) FILTER (WHERE late) * 10000.0 / count(*)) / 100 AS next_late_pct
FROM (
    SELECT late, lag(late) OVER (PARTITION BY truck_id, CAST(scheduled_datetime AS DATE)
                                 ORDER BY scheduled_datetime, event_id) AS previous_late
    FROM (
        SELECT tr.truck_id, e.event_id, e.scheduled_datetime, e.actual_datetime > e.scheduled_datetime AS late
        FROM current_deliveries e JOIN trips tr ON e.trip_id = tr.trip_id
        WHERE e.actual_datetime IS NOT NULL
    )
)
WHERE previous_late IS NOT NULL
GROUP BY previous_late
