-- include: distinct_sources
SELECT truck_id, count(*) AS repair_count, min(maintenance_date) AS first_repair, max(maintenance_date) AS last_repair,
       CASE WHEN count(DISTINCT maintenance_date) > 1
            THEN round(date_diff('day', min(maintenance_date), max(maintenance_date)) * 10.0
                       / (count(DISTINCT maintenance_date) - 1)) / 10 END AS avg_days_between
FROM repairs GROUP BY truck_id
