-- uses: roster_log
SELECT prov_id, date_trunc('hour', activity_ts) AS hour_start, activity_type,
       ((sum(seconds) * 1000000 // 60)::DECIMAL(18, 0) * 0.000001)::DECIMAL(17, 6) AS active_minutes
FROM roster_log
GROUP BY ALL
