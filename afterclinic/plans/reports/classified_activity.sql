-- uses: roster_log
SELECT prov_id, user_id, activity_date, activity_hour, activity_id, activity_type, active_seconds
FROM roster_log
WHERE month_start = DATE '2024-06-01'
