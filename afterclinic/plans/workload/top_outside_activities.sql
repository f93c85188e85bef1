-- uses: log_against_schedule
SELECT prov_id, month_start,
       (row_number() OVER (own_month ORDER BY outside_seconds DESC, activity_id))::INT AS place,
       activity_id, outside_seconds,
       outside_seconds / sum(outside_seconds) OVER own_month AS share
FROM (
    SELECT prov_id, month_start, activity_id, sum(outside)::BIGINT AS outside_seconds
    FROM log_against_schedule WHERE activity_id IS NOT NULL GROUP BY ALL
)
WHERE outside_seconds > 0
WINDOW own_month AS (PARTITION BY prov_id, month_start)
QUALIFY place <= 5
