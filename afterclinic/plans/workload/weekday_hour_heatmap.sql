-- uses: provider_roster, log_against_schedule
SELECT specialty, d::INT AS day_of_week, h::INT AS hour_of_day,
       count(DISTINCT l.prov_id) AS active_providers,
       coalesce(sum(seconds), 0) / 60 / (29 * count(DISTINCT r.prov_id)) AS mean_active_minutes,
       coalesce(sum(outside), 0) / 60 / (29 * count(DISTINCT r.prov_id)) AS mean_outside_minutes
FROM provider_roster r CROSS JOIN range(1, 8) days(d) CROSS JOIN range(24) hours(h)
LEFT JOIN (
    SELECT * FROM log_against_schedule
    WHERE activity_date BETWEEN DATE '2023-12-24' AND DATE '2024-07-13'
) l ON l.prov_id = r.prov_id AND dayofweek(activity_date) + 1 = d AND activity_hour = h
GROUP BY ALL
