-- Dated log rows of roster providers.
-- uses: roster_ids
SELECT prov_id, user_id, activity_ts, activity_id, active_seconds, loaded_on,
       activity_ts::DATE AS activity_date,
       hour(activity_ts)::INT AS activity_hour,
       activity_date - dayofweek(activity_date)::INT AS week_start,
       date_trunc('month', activity_date)::DATE AS month_start,
       coalesce(active_seconds, 0) AS seconds,
       if(workspace IS NULL OR regexp_matches(workspace, '^(amb|tel|none)-', 'i'), 'AMB', 'OTHER')
           AS activity_type
FROM activity_log JOIN employees USING (user_id) JOIN roster_ids USING (prov_id)
WHERE activity_ts IS NOT NULL
