-- uses: roster_log
WITH worked AS (
    SELECT prov_id, activity_date, sum(seconds) AS seconds,
           activity_date - (row_number() OVER (PARTITION BY prov_id ORDER BY activity_date))::INT AS run
    FROM roster_log GROUP BY prov_id, activity_date HAVING sum(seconds) > 0
)
SELECT prov_id, min(activity_date) AS first_date, max(activity_date) AS last_date,
       count(*)::INT AS run_days, sum(seconds)::BIGINT AS active_seconds
FROM worked
GROUP BY prov_id, run
HAVING count(*) >= 7
