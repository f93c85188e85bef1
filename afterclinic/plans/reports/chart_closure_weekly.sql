-- uses: closure_measures, resolve_metric_targets
SELECT week_dt, t.* EXCLUDE (summary_id), 'Avg Time (sec) to Closed Enc' AS metric_def,
       m.* EXCLUDE (summary_id, week_dt)
FROM closure_measures m JOIN resolve_metric_targets t ON t.summary_id = m.summary_id
