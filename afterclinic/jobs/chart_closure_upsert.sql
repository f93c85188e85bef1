-- uses: closure_series
SELECT summary_id, week_dt, mean AS avg_close_time_sec,
       coalesce(mean <= 86400, false)::INT AS close_same_day,
       coalesce(mean <= 259200, false)::INT AS close_three_day,
       min(run)::DATE AS first_run, max(run)::DATE AS last_run
FROM (
    SELECT *, sum_seconds / nullif(sample_size, 0) AS mean
    FROM weekly_metrics SEMI JOIN closure_series USING (summary_id)
)
JOIN generate_series(DATE '2024-02-15', DATE '2024-07-15', INTERVAL 1 MONTH) runs(run)
  ON week_dt > date_trunc('month', run) - INTERVAL 1 MONTH AND week_dt <= run
GROUP BY ALL
