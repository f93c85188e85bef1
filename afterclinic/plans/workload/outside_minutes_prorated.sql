-- uses: roster_log, covered_minutes
SELECT prov_id, activity_date,
       sum(seconds) / 60 AS active_minutes,
       sum(if(coverage IS NULL, seconds, 0)) / 60 AS uncovered_minutes,
       sum(seconds * (60 - coalesce(coverage, 0))) / 3600 AS prorated_minutes
FROM roster_log
LEFT JOIN (
    SELECT prov_id, covered::DATE AS activity_date, hour(covered) AS activity_hour,
           count(DISTINCT covered) AS coverage
    FROM covered_minutes GROUP BY ALL
) USING (prov_id, activity_date, activity_hour)
GROUP BY ALL
