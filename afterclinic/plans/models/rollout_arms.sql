-- uses: provider_week_panel
SELECT prov_id,
       CASE WHEN adoption_week IS NULL THEN 'control'
            WHEN adoption_week >= DATE '2024-06-02' THEN 'late' ELSE 'adopter' END AS arm,
       avg(outside_seconds / 60) FILTER (week_start < DATE '2024-03-03') AS baseline_minutes,
       avg(outside_seconds / 60) FILTER (week_start >= DATE '2024-06-02') AS actual_minutes
FROM provider_week_panel
GROUP BY prov_id, adoption_week
HAVING sum(scheduled_minutes) FILTER (week_start < DATE '2024-03-03') > 0
