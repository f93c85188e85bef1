-- uses: hourly_activity
SELECT activity_prov_id, activity_date, activity_hour, activity_type, activity_minutes
FROM hourly_activity
WHERE activity_id = -998 AND activity_type <> 'PAD'
