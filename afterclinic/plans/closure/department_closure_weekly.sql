-- uses: closure_weeks
SELECT department_id, week_dt, department_name,
       count(*) AS series_count,
       sum(sample_size)::BIGINT AS closed_encounters,
       sum(sum_seconds) / sum(sample_size) / 86400 AS mean_days,
       avg((sum_seconds / sample_size <= 86400)::INT) AS same_day_share,
       avg((sum_seconds / sample_size <= 259200)::INT) AS three_day_share
FROM closure_weeks LEFT JOIN departments ON department_id = department_target
GROUP BY ALL
