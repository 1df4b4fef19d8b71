WITH changes AS (
    SELECT driver_id, changed_at, arg_max(lower(trim(duty_status)), log_id) AS status
    FROM duty_logs WHERE lower(trim(duty_status)) IN ('driving', 'on duty', 'off duty', 'sleeper berth')
    GROUP BY driver_id, changed_at
), work AS (
    SELECT driver_id, changed_at AS start, status,
           coalesce(lead(changed_at) OVER (PARTITION BY driver_id ORDER BY changed_at), changed_at) AS stop
    FROM changes QUALIFY status IN ('driving', 'on duty')
), marked AS (
    SELECT *, CASE WHEN start - lag(stop) OVER (PARTITION BY driver_id ORDER BY start) < INTERVAL 10 HOUR THEN 0 ELSE 1 END AS starts
    FROM work
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY driver_id ORDER BY start) AS shift FROM marked
), shifts AS (
    SELECT driver_id, shift, min(start) AS shift_start, max(stop) AS shift_end,
           coalesce(sum(epoch_us(stop) - epoch_us(start)) FILTER (status = 'driving'), 0) AS driving,
           sum(epoch_us(stop) - epoch_us(start)) AS work,
           max(stop) FILTER (status = 'driving' AND stop > start) AS driven_until
    FROM numbered GROUP BY driver_id, shift
)
SELECT driver_id, shift_start, shift_end, round(driving / 36000000.0) / 100 AS driving_hours, round(work / 36000000.0) / 100 AS work_hours,
       driving > 11 * 3600000000 AS over_driving_limit,
       coalesce(driven_until > shift_start + INTERVAL 14 HOUR, false) AS over_duty_limit
FROM shifts
