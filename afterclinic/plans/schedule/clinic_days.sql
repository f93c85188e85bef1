-- uses: scheduled_minutes
SELECT prov_id, scheduled_date,
       if(bool_or(scheduled_minutes > 0), 'Y', 'N') AS clinic_day,
       (count(*) FILTER (scheduled_minutes > 0))::INT AS clinic_hours,
       min(scheduled_hour) FILTER (scheduled_minutes > 0) AS first_hour,
       max(scheduled_hour) FILTER (scheduled_minutes > 0) AS last_hour
FROM scheduled_minutes
GROUP BY ALL
