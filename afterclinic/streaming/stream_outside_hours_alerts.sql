-- uses: log_against_schedule
SELECT prov_id, activity_date, sum(seconds)::BIGINT AS outside_seconds, max(activity_hour) AS last_hour
FROM log_against_schedule
WHERE is_outside
GROUP BY ALL
HAVING outside_seconds >= 3600
