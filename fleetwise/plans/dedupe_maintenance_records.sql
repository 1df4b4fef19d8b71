-- include: distinct_sources
SELECT * FROM repairs
