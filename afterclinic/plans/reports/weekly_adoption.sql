-- uses: eligible_encounters
SELECT visit_prov_id, week_start,
       count(*) FILTER (ambient) AS total_amb_encounters,
       count(*) AS total_encounters,
       avg(ambient::INT) AS perc
FROM eligible_encounters
GROUP BY ALL
HAVING bool_or(ambient)
