-- uses: changes_around_cohorts
WITH sides AS (
    SELECT measure, cohort, adoption_week, count(*) AS n, avg(change) AS mean, var_samp(change) AS spread
    FROM changes_around_cohorts GROUP BY ALL
)
SELECT measure, a.adoption_week, a.n AS adopters, c.n AS controls,
       a.mean AS adopter_change, c.mean AS control_change, a.mean - c.mean AS effect,
       sqrt(a.spread / a.n + c.spread / c.n) AS std_error
FROM sides a JOIN sides c USING (measure, cohort)
WHERE a.adoption_week = cohort AND c.adoption_week IS NULL
