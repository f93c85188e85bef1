-- uses: roster_ids
SELECT date_trunc('month', activity_ts)::DATE AS month_start,
       CASE WHEN activity_ts IS NULL THEN 'no_time'
            WHEN e.user_id IS NULL THEN 'unknown_user'
            WHEN p.prov_id IS NULL THEN 'no_provider'
            WHEN (active_status = 1 AND source_type = 1) IS NOT TRUE THEN 'not_active_internal'
            WHEN r.prov_id IS NULL THEN 'no_specialty'
            WHEN activity_id IS NULL THEN 'totals_only'
            ELSE 'reported' END AS fate,
       count(*) AS row_count,
       sum(coalesce(active_seconds, 0))::BIGINT AS active_seconds,
       count(*) FILTER (loaded_on > last_day(activity_ts) + 1) AS late_rows
FROM activity_log l
LEFT JOIN employees e ON e.user_id = l.user_id
LEFT JOIN providers p ON p.prov_id = e.prov_id
LEFT JOIN roster_ids r ON r.prov_id = p.prov_id
GROUP BY ALL
