-- include: current_events
-- include: distinct_sources
, last_delivery AS (
    SELECT load_id, truck_id FROM (
        SELECT e.load_id, tr.truck_id,
               row_number() OVER (PARTITION BY e.load_id ORDER BY e.actual_datetime DESC NULLS LAST, e.event_id DESC) AS rn
        FROM current_deliveries e JOIN trips tr ON e.trip_id = tr.trip_id
    ) WHERE rn = 1
),
truck_revenue AS (
    SELECT d.truck_id, sum(l.revenue) AS revenue
    FROM last_delivery d JOIN loads l ON d.load_id = l.load_id
    WHERE l.revenue IS NOT NULL GROUP BY d.truck_id
),
per_truck AS (
    SELECT upper(trim(t.make)) AS make, COALESCE(rv.revenue, 0) AS revenue,
           COALESCE(f.c, 0) + COALESCE(r.c, 0) AS expense
    FROM trucks t
    LEFT JOIN truck_revenue rv ON t.truck_id = rv.truck_id
    LEFT JOIN (SELECT truck_id, sum(total_cost) AS c FROM fuel GROUP BY 1) f ON t.truck_id = f.truck_id
    LEFT JOIN (SELECT truck_id, sum(total_cost) AS c FROM repairs GROUP BY 1) r ON t.truck_id = r.truck_id
)
SELECT make, count(*) AS truck_count, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(expense) AS DOUBLE) AS expense,
       round(CAST((sum(revenue) - sum(expense)) * 10000 AS DOUBLE) / NULLIF(CAST(sum(expense) AS DOUBLE), 0)) / 10000
           AS profit_to_expense
FROM per_truck GROUP BY make
