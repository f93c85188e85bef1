-- uses: panel_outcomes
SELECT measure, ceil(4 * use_share)::INT AS use_band, count(*) AS provider_weeks,
       count(DISTINCT prov_id) AS providers, avg(use_share) AS mean_use_share,
       avg(outcome - baseline) AS mean_change
FROM panel_outcomes
JOIN (
    SELECT measure, prov_id, avg(outcome) AS baseline
    FROM panel_outcomes WHERE week_start < DATE '2024-03-03' GROUP BY ALL
) USING (measure, prov_id)
WHERE week_start >= DATE '2024-03-10' AND use_share + outcome + baseline IS NOT NULL
GROUP BY ALL
