-- Shared definitions: per-truck fuel and metric sums.
fuel_sums AS (
    SELECT truck_id, count(*) AS f, sum(total_cost) AS fc, sum(gallons) AS g FROM fuel GROUP BY truck_id
),
metric_sums AS (
    SELECT truck_id, count(*) AS m, sum(maintenance_cost) AS mc, sum(utilization_rate) AS us
    FROM truck_utilization_metrics GROUP BY truck_id
),
economics AS (
    SELECT t.truck_id, t.make, t.model_year,
           round(CAST(fs.fc * COALESCE(ms.m, 1) AS DOUBLE), 2) AS total_fuel_spend,
           round(CAST(ms.mc * COALESCE(fs.f, 1) AS DOUBLE), 2) AS total_maintenance_spend,
           round(CAST(fs.g * COALESCE(ms.m, 1) AS DOUBLE), 2) AS total_gallons_consumed,
           round(CAST((fs.fc * COALESCE(ms.m, 1) + ms.mc * COALESCE(fs.f, 1)) * 100 AS DOUBLE)
                 / NULLIF(CAST(COALESCE(fs.f, 1) * 2400 * ms.us AS DOUBLE), 0)) / 100 AS estimated_cost_per_mile
    FROM trucks t
    LEFT JOIN fuel_sums fs ON t.truck_id = fs.truck_id
    LEFT JOIN metric_sums ms ON t.truck_id = ms.truck_id
),
economics_per_truck AS (
    SELECT t.truck_id, t.make, t.model_year,
           CAST(COALESCE(fs.fc, 0) AS DOUBLE) AS total_fuel_spend,
           CAST(COALESCE(ms.mc, 0) AS DOUBLE) AS total_maintenance_spend,
           CAST(COALESCE(fs.g, 0) AS DOUBLE) AS total_gallons_consumed,
           round(CAST((COALESCE(fs.fc, 0) + COALESCE(ms.mc, 0)) * 100 AS DOUBLE)
                 / NULLIF(CAST(2400 * ms.us AS DOUBLE), 0)) / 100 AS estimated_cost_per_mile
    FROM trucks t
    LEFT JOIN fuel_sums fs ON t.truck_id = fs.truck_id
    LEFT JOIN metric_sums ms ON t.truck_id = ms.truck_id
)
