-- Shared definitions: de-duplicated fuel purchases and repair invoices.
fuel AS (
    SELECT DISTINCT purchase_id, truck_id, purchase_time, gallons, total_cost, station_region FROM fuel_purchases
),
repairs AS (
    SELECT r.*, r.truck_id IN (SELECT truck_id FROM trucks) AS known_truck
    FROM (SELECT DISTINCT maintenance_id, truck_id, maintenance_date, maintenance_type, total_cost, description
          FROM maintenance_records) r
)
