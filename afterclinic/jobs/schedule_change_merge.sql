-- uses: roster_ids, roster_log
WITH schedules AS (
    SELECT side, slot_loads.*
    FROM slot_loads, (VALUES ('old', DATE '2024-07-01'), ('new', DATE '9999-12-31')) sides(side, through)
    WHERE loaded_on <= through
    QUALIFY row_number() OVER (PARTITION BY side, slot_row_id ORDER BY version DESC) = 1
), offered AS (
    SELECT side, prov_id, slot_start::DATE AS activity_date, slot_length,
           60 * hour(slot_start) + minute(slot_start) AS starts,
           ((starts + slot_length) % 1440 + 1440) % 1440 AS ends
    FROM schedules JOIN roster_ids USING (prov_id)
    WHERE NOT deleted AND appt_number = 0 AND day_held ~ '^[Nn] *$' AND time_held ~ '^[Nn] *$'
      AND day_unavailable ~ '^[Nn] *$' AND time_unavailable ~ '^[Nn] *$'
), scheduled AS (
    SELECT side, prov_id, activity_date, h::INT AS activity_hour,
           60 * sum(CASE WHEN ends // 60 = starts // 60 THEN slot_length
                         WHEN ends > starts THEN least(ends, 60 * h + 60) - greatest(starts, 60 * h)
                         ELSE 0 END) AS seconds
    FROM offered JOIN range(24) hours(h) ON h BETWEEN starts // 60 AND greatest(starts, ends) // 60
    GROUP BY ALL
), parts AS (
    SELECT *, -999 AS id, 'AMB' AS activity_type FROM scheduled
    UNION ALL
    SELECT side, prov_id, activity_date, activity_hour, seconds, -997, activity_type
    FROM (SELECT *, unnest(['old', 'new']) AS side FROM roster_log)
    ANTI JOIN (SELECT * FROM scheduled WHERE seconds > 0)
    USING (side, prov_id, activity_date, activity_hour)
), totals AS (
    SELECT prov_id AS activity_prov_id, activity_date, activity_hour,
           id::DECIMAL(18, 0) AS activity_id, activity_type,
           sum(seconds) FILTER (side = 'old') AS was, sum(seconds) FILTER (side = 'new') AS is_now
    FROM parts
    WHERE activity_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    GROUP BY prov_id, activity_date, activity_hour, id, activity_type
)
SELECT * EXCLUDE (was, is_now),
       CASE WHEN was IS NULL THEN 'insert' WHEN is_now IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       ((was * 1000000 // 60)::DECIMAL(18, 0) * 0.000001)::DECIMAL(17, 6) AS old_minutes,
       ((is_now * 1000000 // 60)::DECIMAL(18, 0) * 0.000001)::DECIMAL(17, 6) AS new_minutes
FROM totals
WHERE was IS DISTINCT FROM is_now
