-- include: distinct_sources
, priced AS (
    SELECT purchase_id, truck_id, station_region, strftime(purchase_time, '%Y-%m') AS report_month,
           CAST(total_cost AS DOUBLE) / CAST(gallons AS DOUBLE) AS price
    FROM fuel WHERE gallons > 0 AND total_cost IS NOT NULL
),
med AS (
    SELECT station_region, report_month, median(price) AS median_price FROM priced GROUP BY 1, 2
),
dev AS (
    SELECT p.*, m.median_price, abs(p.price - m.median_price) AS abs_dev
    FROM priced p JOIN med m USING (station_region, report_month)
),
mad AS (
    SELECT station_region, report_month, median(abs_dev) AS mad FROM dev GROUP BY 1, 2
)
SELECT d.purchase_id, d.truck_id, d.station_region, d.report_month, d.price AS price_per_gallon, d.median_price,
       m.mad, d.price - d.median_price AS deviation
FROM dev d JOIN mad m USING (station_region, report_month)
WHERE CASE WHEN m.mad = 0 THEN d.abs_dev > 0 ELSE d.abs_dev > 5 * m.mad END
