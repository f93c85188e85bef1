-- uses: log_against_schedule
WITH totals AS (
    SELECT prov_id AS activity_prov_id, activity_date, activity_hour,
           id::DECIMAL(18, 0) AS activity_id, activity_type,
           sum(seconds) FILTER (loaded_on <= DATE '2024-07-01') AS on_time, sum(seconds) AS in_all
    FROM (
        SELECT *, unnest([activity_id, -998, if(is_outside, -997, NULL)]) AS id
        FROM log_against_schedule WHERE month_start = DATE '2024-06-01'
    )
    WHERE id IS NOT NULL
    GROUP BY prov_id, activity_date, activity_hour, id, activity_type
)
SELECT * EXCLUDE (on_time, in_all),
       if(on_time IS NULL, 'insert', 'update') AS change_kind,
       ((on_time * 1000000 // 60)::DECIMAL(18, 0) * 0.000001)::DECIMAL(17, 6) AS old_minutes,
       ((in_all * 1000000 // 60)::DECIMAL(18, 0) * 0.000001)::DECIMAL(17, 6) AS new_minutes
FROM totals
WHERE on_time IS DISTINCT FROM in_all
