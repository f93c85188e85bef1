-- uses: visits
SELECT visit_prov_id, week_start, count(*) AS total, count(*) FILTER (ambient) AS used
FROM visits
WHERE in_pilot AND visit_prov_id IS NOT NULL
GROUP BY ALL
