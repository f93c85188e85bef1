-- uses: closure_series
SELECT DISTINCT *, sum_seconds / sample_size / 86400 AS days
FROM weekly_metrics JOIN closure_series USING (summary_id)
WHERE sum_seconds IS NOT NULL AND sample_size > 0
