SELECT incident_type, at_fault, count(*) AS incident_count, CAST(COALESCE(sum(incident_cost), 0) AS DOUBLE) AS total_cost,
       round(CAST(COALESCE(sum(incident_cost), 0) * 10000 AS DOUBLE)
             / NULLIF(CAST(sum(sum(incident_cost)) OVER () AS DOUBLE), 0)) / 100 AS cost_share_pct
FROM (
    SELECT CASE lower(trim(incident_type))
                WHEN 'equipment damage' THEN 'Equipment Damage' WHEN 'dot violation' THEN 'DOT Violation'
                WHEN 'collision' THEN 'Collision' WHEN 'cargo damage' THEN 'Cargo Damage' ELSE 'Other' END AS incident_type,
           at_fault, incident_cost
    FROM safety_incidents
)
GROUP BY 1, 2
