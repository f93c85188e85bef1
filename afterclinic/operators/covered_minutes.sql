-- One row for every minute of every open roster slot.
-- uses: offered_slots, roster_ids
SELECT prov_id, unnest(range(starts, ends, INTERVAL 1 MINUTE)) AS covered
FROM offered_slots SEMI JOIN roster_ids USING (prov_id)
WHERE slot_length > 0
