-- include: current_events
-- include: customer_levels
SELECT * FROM levels
