WITH drivers_judged AS (
    SELECT driver_id, sum(miles_driven) AS miles,
           round(CAST(sum(on_time_delivery_rate) * 10000 AS DOUBLE) / count(on_time_delivery_rate)) / 10000 AS on_time_rate
    FROM driver_monthly_metrics GROUP BY driver_id
    HAVING count(miles_driven) > 0 AND count(on_time_delivery_rate) > 0
), ranked AS (
    SELECT *, rank() OVER (ORDER BY miles DESC) AS miles_rank, rank() OVER (ORDER BY on_time_rate DESC) AS on_time_rank
    FROM drivers_judged
)
SELECT driver_id, CAST(miles AS DOUBLE) AS total_miles, on_time_rate, miles_rank, on_time_rank, miles_rank - on_time_rank AS rank_change
FROM ranked
