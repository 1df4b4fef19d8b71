SELECT at_fault, count(*) AS incident_count, CAST(COALESCE(sum(incident_cost), 0) AS DOUBLE) AS total_cost,
       round(CAST((COALESCE(sum(incident_cost), 0)) * 10000 AS DOUBLE)
             / NULLIF(CAST(sum(sum(incident_cost)) OVER () AS DOUBLE), 0)) / 100 AS cost_share_pct
FROM safety_incidents GROUP BY at_fault
