-- uses: provider_week_panel
SELECT prov_id, week_start, outside_seconds / 60 AS actual_minutes,
       lag(outside_seconds) OVER (PARTITION BY prov_id ORDER BY week_start) / 60 AS previous_minutes
FROM provider_week_panel
QUALIFY week_start >= DATE '2024-06-02'
