-- include: current_events
-- include: risk_profiles
SELECT * FROM risk_rows
