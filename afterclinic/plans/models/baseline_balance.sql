-- uses: provider_week_panel
WITH averages AS (
    SELECT adoption_week IS NOT NULL AS adopter,
           [avg(scheduled_minutes), avg(active_seconds) / 60, avg(outside_seconds) / 60,
            avg(encounters), avg(close_days)] AS means
    FROM provider_week_panel WHERE week_start < DATE '2024-03-03' GROUP BY prov_id, adoption_week
)
SELECT characteristic,
       count(means[n]) FILTER (adopter) AS adopters, count(means[n]) FILTER (NOT adopter) AS controls,
       avg(means[n]) FILTER (adopter) AS adopter_mean, avg(means[n]) FILTER (NOT adopter) AS control_mean,
       (adopter_mean - control_mean) / nullif(sqrt(
           (var_samp(means[n]) FILTER (adopter) + var_samp(means[n]) FILTER (NOT adopter)) / 2), 0)
           AS standardized_difference
FROM (VALUES (1, 'scheduled_minutes'), (2, 'active_minutes'), (3, 'outside_minutes'),
             (4, 'encounters'), (5, 'close_days')) listed(n, characteristic)
LEFT JOIN averages ON true
GROUP BY characteristic
