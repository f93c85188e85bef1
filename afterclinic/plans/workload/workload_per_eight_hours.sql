-- uses: offered_slots, slot_credits, log_against_schedule
WITH months AS (
    SELECT prov_id, month_start FROM offered_slots GROUP BY ALL HAVING sum(slot_length) >= 960
), scheduled AS (
    SELECT prov_id, month_start, sum(credited_minutes)::BIGINT AS scheduled_minutes
    FROM slot_credits GROUP BY ALL
), worked AS (
    SELECT prov_id, month_start, sum(seconds) AS active, sum(outside) AS outside
    FROM log_against_schedule
    SEMI JOIN (SELECT * FROM offered_slots WHERE slot_length IS NOT NULL)
        USING (prov_id, month_start, week_start)
    GROUP BY ALL
)
SELECT prov_id, month_start, scheduled_minutes,
       coalesce(active, 0) / 60 AS active_minutes,
       coalesce(outside, 0) / 60 AS outside_minutes,
       if(scheduled_minutes > 0, active_minutes * 480 / scheduled_minutes, NULL) AS active_per_8h,
       if(scheduled_minutes > 0, outside_minutes * 480 / scheduled_minutes, NULL) AS outside_per_8h
FROM months JOIN scheduled USING (prov_id, month_start) LEFT JOIN worked USING (prov_id, month_start)
