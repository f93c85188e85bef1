-- uses: offered_slots
SELECT prov_id, week_start, count(*) AS openings,
       count(*) FILTER (bookings >= 1) AS booked,
       count(*) FILTER (bookings >= 2) AS overbooked,
       booked / openings AS fill_rate
FROM (SELECT DISTINCT prov_id, slot_start, week_start FROM offered_slots WHERE prov_id IS NOT NULL)
LEFT JOIN (
    SELECT prov_id, slot_start, count(DISTINCT appt_number) AS bookings
    FROM slots WHERE appt_number > 0 GROUP BY ALL
) USING (prov_id, slot_start)
GROUP BY prov_id, week_start
