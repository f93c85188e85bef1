-- uses: offered_slots, roster_ids
SELECT prov_id, month_start, sum(slot_length) / 60 AS monthly_hours
FROM offered_slots SEMI JOIN roster_ids USING (prov_id)
GROUP BY ALL
HAVING sum(slot_length) < 960
