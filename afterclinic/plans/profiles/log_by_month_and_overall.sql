-- Every dated log row with an activity twice: under its month, and under a null month.
SELECT *, unnest([date_trunc('month', activity_ts)::DATE, NULL]) AS month_start
FROM activity_log
WHERE activity_ts IS NOT NULL AND activity_id IS NOT NULL
