SELECT upper(trim(t.make)) AS make, t.model_year, count(*) AS trips,
       CAST(sum(tr.actual_distance_miles) AS DOUBLE) AS total_miles,
       CAST(sum(tr.fuel_gallons_used) AS DOUBLE) AS total_gallons,
       round(CAST((sum(tr.actual_distance_miles) FILTER (WHERE tr.fuel_gallons_used > 0)) * 100 AS DOUBLE)
             / NULLIF(CAST(sum(tr.fuel_gallons_used) FILTER (WHERE tr.fuel_gallons_used > 0) AS DOUBLE), 0)) / 100
           AS fleet_mpg
FROM trips tr JOIN trucks t ON tr.truck_id = t.truck_id
GROUP BY 1, 2
