-- uses: covered_minutes
SELECT prov_id, covered::DATE AS scheduled_date, hour(covered)::INT AS scheduled_hour,
       count(*) AS scheduled_minutes
FROM covered_minutes
GROUP BY ALL
