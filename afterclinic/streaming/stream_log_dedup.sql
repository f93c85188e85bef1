SELECT user_id, activity_ts::DATE AS activity_date, count(*) AS kept_rows,
       coalesce(sum(active_seconds), 0)::BIGINT AS active_seconds
FROM (SELECT DISTINCT * EXCLUDE (loaded_on) FROM activity_log WHERE activity_ts IS NOT NULL)
GROUP BY ALL
