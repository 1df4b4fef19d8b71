-- Shared definitions: monthly delivery and incident counts.
monthly AS (
    SELECT strftime(actual_datetime, '%Y-%m') AS report_month,
           count(event_id) AS total_deliveries,
           count(*) FILTER (WHERE on_time_flag = 'True') AS on_time
    FROM current_deliveries
    GROUP BY 1
),
incident_months AS (
    SELECT strftime(CASE WHEN regexp_full_match(incident_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                         THEN TRY_CAST(incident_date AS TIMESTAMP) END, '%Y-%m') AS report_month,
           count(*) AS n
    FROM safety_incidents
    GROUP BY 1
),
trends AS (
    SELECT m.report_month, m.total_deliveries,
           round(m.on_time * 10000.0 / m.total_deliveries) / 100 AS on_time_delivery_rate,
           COALESCE(i.n, 0) AS monthly_incidents
    FROM monthly m LEFT JOIN incident_months i ON m.report_month = i.report_month
)
