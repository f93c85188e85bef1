-- uses: roster_ids, slot_credits, log_against_schedule, visits, closure_weeks
SELECT prov_id, week_start,
       coalesce(minutes, 0)::BIGINT AS scheduled_minutes,
       coalesce(active, 0)::BIGINT AS active_seconds,
       coalesce(outside, 0)::BIGINT AS outside_seconds,
       if(minutes > 0, 8 * active_seconds / minutes, NULL) AS active_per_8h,
       if(minutes > 0, 8 * outside_seconds / minutes, NULL) AS outside_per_8h,
       coalesce(total, 0) AS encounters,
       coalesce(used, 0) AS ambient_encounters,
       used / total AS use_share,
       min(week_start) FILTER (used > 0) OVER (PARTITION BY prov_id) AS adoption_week,
       close_days
FROM (
    SELECT prov_id, w::DATE AS week_start
    FROM roster_ids, range(DATE '2023-12-24', DATE '2024-07-14', INTERVAL 7 DAY) weeks(w)
)
LEFT JOIN (
    SELECT prov_id, week_start, sum(credited_minutes) AS minutes FROM slot_credits GROUP BY ALL
) USING (prov_id, week_start)
LEFT JOIN (
    SELECT prov_id, week_start, sum(seconds) AS active, sum(outside) AS outside
    FROM log_against_schedule GROUP BY ALL
) USING (prov_id, week_start)
LEFT JOIN (
    SELECT visit_prov_id AS prov_id, week_start, count(*) AS total, count(*) FILTER (ambient) AS used
    FROM visits GROUP BY ALL
) USING (prov_id, week_start)
LEFT JOIN (
    SELECT prov_id, week_dt - dayofweek(week_dt)::INT AS week_start,
           sum(sum_seconds) / sum(sample_size) / 86400 AS close_days
    FROM closure_weeks JOIN employees ON user_id = user_target GROUP BY ALL
) USING (prov_id, week_start)
