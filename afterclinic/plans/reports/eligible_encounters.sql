-- uses: visits
SELECT encounter_id, visit_prov_id, encounter_date, encounter_type, ambient, week_start
FROM visits
WHERE in_pilot
