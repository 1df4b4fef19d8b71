SELECT incident_id, driver_id, truck_id, route_id,
       CASE WHEN regexp_full_match(incident_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(incident_date AS TIMESTAMP) END AS incident_date,
       CASE lower(trim(incident_type))
            WHEN 'equipment damage' THEN 'Equipment Damage' WHEN 'dot violation' THEN 'DOT Violation'
            WHEN 'collision' THEN 'Collision' WHEN 'cargo damage' THEN 'Cargo Damage' ELSE 'Other' END AS incident_type,
       at_fault, incident_cost, description
FROM safety_incidents
WHERE regexp_full_match(incident_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
  AND TRY_CAST(incident_date AS TIMESTAMP) IS NOT NULL
