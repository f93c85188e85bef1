-- uses: closure_weeks
SELECT department_id, month_start,
       (row_number() OVER (PARTITION BY department_id, month_start ORDER BY mean_days DESC, user_id))::INT
           AS place,
       user_id, closed_encounters, mean_days
FROM (
    SELECT department_id, date_trunc('month', week_dt)::DATE AS month_start, user_id,
           sum(sample_size)::BIGINT AS closed_encounters,
           sum(sum_seconds) / sum(sample_size) / 86400 AS mean_days
    FROM closure_weeks
    JOIN departments ON department_id = department_target
    JOIN employees ON user_id = user_target
    GROUP BY ALL
)
QUALIFY place <= 3
