-- uses: metric_series
SELECT summary_id, week_dt,
       sum_seconds / nullif(sample_size, 0) AS avg_close_time_sec,
       avg_close_time_sec / 86400 AS avg_close_time_day,
       coalesce(avg_close_time_day <= 1, false)::INT AS close_same_day,
       coalesce(avg_close_time_day <= 3, false)::INT AS close_three_day
FROM metric_series
