SELECT t.model_year, year(p.ts) AS incident_year, count(*) AS incident_count,
       CAST(COALESCE(sum(p.incident_cost), 0) AS DOUBLE) AS damage_cost
FROM (
    SELECT truck_id, incident_cost,
           CASE WHEN regexp_full_match(incident_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(incident_date AS TIMESTAMP) END AS ts
    FROM safety_incidents
    WHERE lower(trim(incident_type)) = 'equipment damage'
) p JOIN trucks t ON p.truck_id = t.truck_id
WHERE p.ts IS NOT NULL
GROUP BY 1, 2
