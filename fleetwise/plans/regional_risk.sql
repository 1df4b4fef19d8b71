-- include: current_events
-- include: risk_profiles
SELECT g.region,
       COALESCE(s.n, 0) AS scored_deliveries,
       round(CAST((s.risk_sum) * 10000 AS DOUBLE) / s.n) / 10000 AS avg_risk_score,
       COALESCE(d.n, 0) AS dot_violations
FROM (SELECT DISTINCT region FROM routes) g
LEFT JOIN (SELECT r.region, count(*) AS n, sum(total_exact) AS risk_sum
           FROM scored JOIN routes r ON scored.route_id = r.route_id GROUP BY r.region) s ON g.region = s.region
LEFT JOIN (SELECT r.region, count(*) AS n
           FROM safety_incidents i JOIN routes r ON i.route_id = r.route_id
           WHERE lower(trim(i.incident_type)) = 'dot violation' GROUP BY r.region) d ON g.region = d.region
