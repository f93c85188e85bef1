-- Goes through the dense calendar, which the query itself never builds.
-- uses: active_minutes, clinic_flags
SELECT activity_prov_id, activity_date, activity_hour, activity_minutes, activity_type
FROM active_minutes
JOIN clinic_flags
  ON (prov_id, base_date, base_hour) = (activity_prov_id, activity_date, activity_hour)
WHERE clinic_hour = 'N'
