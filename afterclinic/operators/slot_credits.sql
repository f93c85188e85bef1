-- What each open roster slot gives to each hour of its start date.
-- uses: offered_slots, roster_ids
SELECT s.*, h::INT AS credited_hour,
       CASE WHEN hour(ends) = hour(starts) THEN slot_length
            WHEN hour(ends) > hour(starts)
                THEN if(h = hour(ends), minute(ends), 60) - if(h = hour(starts), minute(starts), 0)
            ELSE 0 END AS credited_minutes
FROM (SELECT * FROM offered_slots SEMI JOIN roster_ids USING (prov_id)) s
JOIN range(24) hours(h) ON h BETWEEN hour(starts) AND greatest(hour(starts), hour(ends))
