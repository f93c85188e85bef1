SELECT date_trunc('month', encounter_date)::DATE AS month_start,
       CASE WHEN e.encounter_id IS NULL THEN 'unknown_encounter'
            WHEN encounter_date IS NULL THEN 'no_date'
            WHEN (encounter_type IN (101, 2561, 2562)) IS NOT TRUE THEN 'other_type'
            WHEN encounter_date < DATE '2024-03-05' THEN 'before_pilot'
            ELSE 'counted' END AS fate,
       count(*) AS sessions, count(DISTINCT s.encounter_id) AS encounters
FROM ambient_sessions s
LEFT JOIN (SELECT DISTINCT * FROM encounters) e ON e.encounter_id = s.encounter_id
GROUP BY ALL
