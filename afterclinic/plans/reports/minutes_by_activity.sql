-- uses: roster_log
SELECT prov_id AS activity_prov_id, activity_date, activity_hour, activity_id, activity_type,
       ((sum(seconds) * 1000000 // 60)::DECIMAL(18, 0) * 0.000001)::DECIMAL(17, 6) AS activity_minutes
FROM roster_log
WHERE month_start = DATE '2024-06-01'
GROUP BY ALL
