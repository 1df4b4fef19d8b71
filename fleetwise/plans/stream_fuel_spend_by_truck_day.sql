-- include: distinct_sources
SELECT truck_id, CAST(purchase_time AS DATE) AS purchase_date, count(*) AS purchases,
       CAST(COALESCE(sum(gallons), 0) AS DOUBLE) AS gallons, CAST(COALESCE(sum(total_cost), 0) AS DOUBLE) AS spend
FROM fuel GROUP BY 1, 2
