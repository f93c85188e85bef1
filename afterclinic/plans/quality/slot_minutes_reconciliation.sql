-- uses: roster_ids, slot_credits
WITH per_slot AS (
    SELECT slot_start, slot_length, sum(credited_minutes) AS credited
    FROM (SELECT DISTINCT slot_start, slot_length, credited_hour, credited_minutes FROM slot_credits)
    GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN slot_start IS NULL THEN 'no_start'
                WHEN (prov_id IN (SELECT prov_id FROM roster_ids)) IS NOT TRUE THEN 'off_roster'
                WHEN (day_held ~ '^[Nn] *$' AND time_held ~ '^[Nn] *$' AND day_unavailable ~ '^[Nn] *$'
                      AND time_unavailable ~ '^[Nn] *$') IS NOT TRUE THEN 'blocked'
                WHEN (slot_length >= 0) IS NOT TRUE THEN 'bad_length'
                WHEN (slot_start + to_minutes(slot_length))::DATE > slot_start::DATE
                    THEN 'reaches_midnight'
                ELSE 'counted' END AS fate
    FROM slots WHERE appt_number = 0
)
SELECT date_trunc('month', slot_start)::DATE AS month_start, fate, count(*) AS slot_count,
       coalesce(sum(slot_length), 0)::BIGINT AS raw_minutes,
       coalesce(sum(credited) FILTER (fate IN ('bad_length', 'reaches_midnight', 'counted')), 0)::BIGINT
           AS reported_minutes
FROM judged LEFT JOIN per_slot USING (slot_start, slot_length)
GROUP BY ALL
