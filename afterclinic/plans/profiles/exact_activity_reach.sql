-- uses: log_by_month_and_overall
SELECT activity_id, month_start, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, date_trunc('hour', activity_ts))) AS user_hours
FROM log_by_month_and_overall
WHERE user_id IS NOT NULL
GROUP BY ALL
