-- include: current_events
-- include: monthly_trends
SELECT row_number() OVER (ORDER BY report_month ASC NULLS FIRST) AS position, * FROM trends
