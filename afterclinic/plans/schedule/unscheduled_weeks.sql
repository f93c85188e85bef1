-- uses: provider_hour_calendar, offered_slots
SELECT prov_id, week_key, week_start FROM provider_hour_calendar
EXCEPT
SELECT prov_id, week_key, week_start FROM offered_slots
WHERE month_start = DATE '2024-06-01' AND slot_length IS NOT NULL
