-- uses: visits, specialty_columns
SELECT grouping(month_start, encounter_type, specialty)::INT AS rolled_up,
       month_start, encounter_type, specialty,
       count(*) AS total_encounters, count(*) FILTER (ambient) AS ambient_encounters,
       avg(ambient::INT) AS use_share,
       count(DISTINCT visit_prov_id) AS working_providers,
       count(DISTINCT visit_prov_id) FILTER (ambient) AS using_providers
FROM (SELECT *, date_trunc('month', encounter_date)::DATE AS month_start FROM visits)
LEFT JOIN specialty_columns ON prov_id = visit_prov_id
WHERE in_pilot AND visit_prov_id IS NOT NULL
GROUP BY CUBE (month_start, encounter_type, specialty)
HAVING count(*) > 0
