-- uses: log_by_month_and_overall
SELECT activity_id, month_start, list(active_seconds ORDER BY active_seconds) AS seconds
FROM log_by_month_and_overall
WHERE active_seconds IS NOT NULL
GROUP BY ALL
