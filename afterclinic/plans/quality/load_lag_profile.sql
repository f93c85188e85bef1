SELECT *, sum(row_count) OVER (own ORDER BY lag_days) / sum(row_count) OVER own AS arrived_share
FROM (
    SELECT 'activity_log' AS table_name, (loaded_on - activity_ts::DATE)::INT AS lag_days,
           count(*) AS row_count
    FROM activity_log GROUP BY ALL
    UNION ALL
    SELECT 'encounters', (loaded_on - encounter_date)::INT, count(*) FROM encounters GROUP BY ALL
)
WHERE lag_days IS NOT NULL
WINDOW own AS (PARTITION BY table_name)
