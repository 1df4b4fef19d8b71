-- include: distinct_sources
SELECT * FROM fuel
