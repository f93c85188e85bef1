-- uses: provider_hour_calendar, low_volume_months, unscheduled_weeks, scheduled_minutes
WITH clinic AS (SELECT * FROM scheduled_minutes WHERE scheduled_minutes > 0)
SELECT prov_id, base_date, base_hour, week_start,
       if((prov_id, month_start) IN (SELECT (prov_id, month_start) FROM low_volume_months), 'N', 'Y')
           AS clinic_month,
       if((prov_id, week_key) IN (SELECT (prov_id, week_key) FROM unscheduled_weeks), 'N', 'Y')
           AS clinic_week,
       if((prov_id, base_date) IN (SELECT (prov_id, scheduled_date) FROM clinic), 'Y', 'N')
           AS clinic_day,
       if((prov_id, base_date, base_hour)
              IN (SELECT (prov_id, scheduled_date, scheduled_hour) FROM clinic), 'Y', 'N')
           AS clinic_hour
FROM provider_hour_calendar
