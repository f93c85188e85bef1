-- uses: offered_slots, roster_ids
SELECT prov_id, slot_start, slot_length, slot_date, hour(starts)::INT AS slot_hour, week_key,
       CASE hour(ends) - hour(starts) WHEN 0 THEN 1 WHEN 1 THEN (minute(ends) = 0)::INT END AS contained
FROM offered_slots SEMI JOIN roster_ids USING (prov_id)
