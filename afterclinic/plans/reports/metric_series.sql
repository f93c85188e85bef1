-- uses: closure_series
SELECT * FROM weekly_metrics SEMI JOIN closure_series USING (summary_id)
WHERE week_dt > DATE '2024-06-01'
