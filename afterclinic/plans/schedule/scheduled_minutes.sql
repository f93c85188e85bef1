-- uses: slot_credits
SELECT prov_id, slot_date AS scheduled_date, credited_hour AS scheduled_hour,
       sum(credited_minutes)::BIGINT AS scheduled_minutes
FROM slot_credits
GROUP BY ALL
