-- include: current_events
-- include: customer_levels
SELECT row_number() OVER (ORDER BY service_level_pct, customer_id) AS position, * FROM levels
