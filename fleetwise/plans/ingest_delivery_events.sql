-- include: current_events
SELECT * FROM typed_events
