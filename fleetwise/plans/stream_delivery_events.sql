-- include: current_events
SELECT * FROM current_events
