-- Solves the normal equations of the two regressors by Cramer's rule.
-- uses: closure_weeks
WITH points AS (
    SELECT summary_id, days AS y, (week_dt - DATE '2024-03-05') / 7 AS t, (t >= 0)::INT AS post
    FROM closure_weeks
), fits AS (
    SELECT summary_id, sum(1 - post)::INT AS weeks_before, sum(post)::INT AS weeks_after,
           var_pop(t) * var_pop(post) - covar_pop(t, post) ^ 2 AS determinant,
           (covar_pop(t, y) * var_pop(post) - covar_pop(post, y) * covar_pop(t, post)) / determinant
               AS trend_per_week,
           (covar_pop(post, y) * var_pop(t) - covar_pop(t, y) * covar_pop(t, post)) / determinant
               AS step_days,
           avg(y) - trend_per_week * avg(t) - step_days * avg(post) AS start_days
    FROM points GROUP BY summary_id HAVING weeks_before >= 3 AND weeks_after >= 3
)
SELECT summary_id, weeks_before, weeks_after, start_days, trend_per_week, step_days,
       sqrt(avg((y - start_days - trend_per_week * t - step_days * post) ^ 2)) AS rmse
FROM fits JOIN points USING (summary_id)
GROUP BY ALL
