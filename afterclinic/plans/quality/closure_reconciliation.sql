-- uses: resolve_metric_targets
SELECT date_trunc('month', week_dt)::DATE AS month_start,
       CASE WHEN w.summary_id NOT IN (SELECT summary_id FROM metric_summaries) THEN 'unknown_series'
            WHEN t.summary_id IS NULL THEN 'other_series'
            WHEN (sum_seconds IS NOT NULL AND sample_size > 0) IS NOT TRUE THEN 'unusable'
            WHEN department_id IS NULL THEN 'unknown_department'
            WHEN user_id IS NULL THEN 'unknown_user'
            ELSE 'counted' END AS fate,
       count(*) AS row_count,
       count(*) - count(DISTINCT (w.summary_id, week_dt)) AS repeated_rows
FROM weekly_metrics w LEFT JOIN resolve_metric_targets t ON t.summary_id = w.summary_id
GROUP BY ALL
