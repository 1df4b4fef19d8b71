-- include: distinct_sources
, majors AS (
    SELECT DISTINCT truck_id, maintenance_date AS day FROM repairs
    WHERE known_truck AND total_cost >= 5000 AND maintenance_date >= DATE '2022-01-01' AND maintenance_date < DATE '{as_of_date}'
), starts AS (
    SELECT truck_id, 'purchase' AS since, acquisition_date AS day FROM trucks
    WHERE acquisition_date >= DATE '2022-01-01' AND acquisition_date < DATE '{as_of_date}'
    UNION ALL SELECT truck_id, 'repair', day FROM majors
), runs AS (
    SELECT upper(trim(t.make)) AS make, s.since, s.day, (
        SELECT min(m.day) FROM majors m WHERE m.truck_id = s.truck_id AND (m.day > s.day OR s.since = 'purchase' AND m.day = s.day)
    ) AS next
    FROM starts s JOIN trucks t ON s.truck_id = t.truck_id
), lengths AS (
    SELECT make, since, CAST(coalesce(next, DATE '{as_of_date}') - day AS INTEGER) AS days, next IS NOT NULL AS ended FROM runs
), steps AS (
    SELECT a.make, a.since, a.days, a.ended, (
        SELECT count(*) FROM lengths b WHERE b.make IS NOT DISTINCT FROM a.make AND b.since = a.since AND b.days >= a.days
    ) AS runs
    FROM (SELECT make, since, days, count(*) AS ended FROM lengths WHERE ended GROUP BY ALL) a
)
SELECT make, since, days, runs, ended, product(1 - ended / runs) OVER (PARTITION BY make, since ORDER BY days) AS share_running FROM steps
