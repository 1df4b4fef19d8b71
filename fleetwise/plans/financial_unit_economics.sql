-- include: distinct_sources
-- include: truck_costs
SELECT * FROM economics
