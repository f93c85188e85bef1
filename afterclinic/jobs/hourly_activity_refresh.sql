-- uses: monthly_hourly_rows
-- The first refresh, which finds no month published.
WITH logged AS (
    SELECT date_trunc('month', activity_ts)::DATE AS report_month, count(*) AS log_rows,
           sum(active_seconds) AS seconds
    FROM activity_log GROUP BY ALL
), reported AS (
    SELECT report_month, count(*) AS report_rows FROM monthly_hourly_rows GROUP BY ALL
)
SELECT report_month, 'published' AS outcome, coalesce(log_rows, 0) AS new_log_rows,
       coalesce(seconds, 0)::BIGINT AS new_seconds, coalesce(report_rows, 0) AS report_rows
FROM (SELECT make_date(2024, month, 1) AS report_month FROM range(1, 7) AS months(month))
LEFT JOIN logged USING (report_month) LEFT JOIN reported USING (report_month)
