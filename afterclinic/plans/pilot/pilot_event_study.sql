-- uses: provider_week_panel
WITH gaps AS (
    SELECT prov_id, ((week_start - adoption_week) / 7)::INT AS relative_week,
           outside_per_8h
           - avg(outside_per_8h) FILTER (adoption_week IS NULL) OVER (PARTITION BY week_start) AS gap
    FROM provider_week_panel
), shifts AS (
    SELECT relative_week, gap - avg(gap) FILTER (relative_week < 0) OVER (PARTITION BY prov_id) AS shift
    FROM gaps
)
SELECT relative_week, count(*) AS providers, avg(shift) AS mean_shift,
       stddev_samp(shift) / sqrt(count(*)) AS std_error
FROM shifts
WHERE shift IS NOT NULL
GROUP BY ALL
