-- include: distinct_sources
, bought AS (
    SELECT f.*, o.odometer_miles,
           sum(coalesce(gallons, 0)) OVER w AS total, count(*) FILTER (gallons IS NULL) OVER w AS unknown
    FROM fuel f LEFT JOIN odometer_readings o USING (purchase_id)
    WINDOW w AS (PARTITION BY truck_id ORDER BY purchase_time, purchase_id ROWS UNBOUNDED PRECEDING)
), readings AS (
    SELECT purchase_id, truck_id, purchase_time, odometer_miles,
           odometer_miles - lag(odometer_miles) OVER w AS miles,
           CASE WHEN unknown = lag(unknown) OVER w THEN total - lag(total) OVER w END AS gallons
    FROM bought WHERE odometer_miles IS NOT NULL
    WINDOW w AS (PARTITION BY truck_id ORDER BY purchase_time, purchase_id)
)
SELECT purchase_id, truck_id, purchase_time, odometer_miles, miles, CAST(gallons AS DOUBLE) AS gallons,
       CASE WHEN miles > 0 AND gallons > 0 THEN round(miles * 100 / CAST(gallons AS DOUBLE)) / 100 END AS mpg
FROM readings
