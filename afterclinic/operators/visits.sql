-- Dated encounters of the pilot's types, once each.
SELECT DISTINCT encounter_id, visit_prov_id, encounter_date, encounter_type, loaded_on,
       encounter_date - dayofweek(encounter_date)::INT AS week_start,
       encounter_date >= DATE '2024-03-05' AS in_pilot,
       in_pilot AND encounter_id IN (SELECT encounter_id FROM ambient_sessions) AS ambient
FROM encounters
WHERE encounter_date IS NOT NULL AND encounter_type IN (101, 2561, 2562)
