-- include: distinct_sources
-- include: truck_costs
SELECT row_number() OVER (ORDER BY estimated_cost_per_mile DESC NULLS LAST, truck_id) AS position, * FROM economics
