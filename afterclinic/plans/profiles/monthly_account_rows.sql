SELECT *, (sum(account_rows) OVER (PARTITION BY month_start))::BIGINT AS month_rows
FROM (
    SELECT date_trunc('month', activity_ts)::DATE AS month_start, user_id, count(*) AS account_rows
    FROM activity_log WHERE activity_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
