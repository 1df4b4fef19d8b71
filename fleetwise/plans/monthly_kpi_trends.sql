-- include: current_events
-- include: monthly_trends
SELECT * FROM trends
