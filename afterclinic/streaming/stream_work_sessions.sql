WITH paused AS (
    SELECT *, activity_ts - lag(activity_ts) OVER (PARTITION BY user_id ORDER BY activity_ts) AS pause
    FROM activity_log
    WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL AND active_seconds > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1 HOUR) OVER (PARTITION BY user_id ORDER BY activity_ts)
                  AS breaks
    FROM paused
)
SELECT user_id, min(activity_ts) AS first_ts, max(activity_ts) AS last_ts, count(*) AS row_count,
       sum(active_seconds)::BIGINT AS active_seconds
FROM numbered
GROUP BY user_id, breaks
