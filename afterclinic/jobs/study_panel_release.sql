-- uses: provider_roster, provider_week_panel
WITH pairs AS (
    SELECT prov_id, specialty, prov_type, count(*) OVER (PARTITION BY specialty, prov_type) >= 5 AS open
    FROM provider_roster
), judged AS (
    SELECT *, CASE WHEN open THEN 'none'
                   WHEN count(*) OVER (PARTITION BY open, specialty) >= 5 THEN 'type'
                   ELSE 'both' END AS masked
    FROM pairs
), shown AS (
    SELECT prov_id, if(masked = 'both', NULL, specialty) AS specialty,
           if(open, prov_type, NULL) AS prov_type, masked
    FROM judged
), released AS (
    SELECT *, count(*) OVER (PARTITION BY masked, specialty, prov_type) AS group_size
    FROM shown QUALIFY group_size >= 5
)
SELECT sha256('trial-key:' || prov_id) AS study_id, week_start, specialty, prov_type, masked,
       group_size, scheduled_minutes, active_seconds, outside_seconds, encounters,
       ambient_encounters, adoption_week, close_days
FROM provider_week_panel JOIN released USING (prov_id)
