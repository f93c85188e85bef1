-- Open slots of any provider. %U numbers weeks from the year's first Sunday.
SELECT prov_id, slot_start, slot_length,
       date_trunc('minute', slot_start) AS starts,
       starts + to_minutes(slot_length) AS ends,
       slot_start::DATE AS slot_date,
       slot_date - dayofweek(slot_date)::INT AS week_start,
       date_trunc('month', slot_date)::DATE AS month_start,
       year(slot_date) || (strftime(slot_date, '%U')::INT
                           + sign(dayofweek(date_trunc('year', slot_date)))) AS week_key
FROM slots
WHERE slot_start IS NOT NULL AND appt_number = 0
  AND day_held ~ '^[Nn] *$' AND time_held ~ '^[Nn] *$'
  AND day_unavailable ~ '^[Nn] *$' AND time_unavailable ~ '^[Nn] *$'
