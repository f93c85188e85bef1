-- uses: panel_outcomes
WITH changes AS (
    SELECT measure, avg(outcome) FILTER (week_start < adoption_week) AS earlier,
           avg(outcome) FILTER (week_start > adoption_week) AS later, later - earlier AS change
    FROM panel_outcomes GROUP BY measure, prov_id HAVING change IS NOT NULL
)
SELECT measure, count(change) AS providers, avg(earlier) AS mean_before, avg(later) AS mean_after,
       avg(change) AS mean_change, median(change) AS median_change,
       stddev_samp(change) / sqrt(count(change)) AS std_error
FROM unnest(['active_per_8h', 'outside_per_8h', 'close_days']) measures(measure)
LEFT JOIN changes USING (measure)
GROUP BY ALL
