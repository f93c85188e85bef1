-- uses: closure_series
WITH received AS (
    SELECT DISTINCT * FROM weekly_metric_loads SEMI JOIN closure_series USING (summary_id)
), in_force AS (
    SELECT summary_id, week_dt, dates.loaded_on AS valid_from,
           own.version, own.sum_seconds, own.sample_size
    FROM received dates JOIN received own USING (summary_id, week_dt)
    WHERE own.loaded_on <= dates.loaded_on
    QUALIFY row_number() OVER (PARTITION BY summary_id, week_dt, valid_from ORDER BY own.version DESC) = 1
), starts AS (
    SELECT *, sum_seconds / nullif(sample_size, 0) AS avg_close_time_sec,
           if(avg_close_time_sec <= 86400, 1, 0) AS close_same_day,
           if(avg_close_time_sec <= 259200, 1, 0) AS close_three_day
    FROM in_force
    WINDOW w AS (PARTITION BY summary_id, week_dt ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR sum_seconds IS DISTINCT FROM lag(sum_seconds) OVER w
         OR sample_size IS DISTINCT FROM lag(sample_size) OVER w
)
SELECT summary_id, week_dt, valid_from, lead(valid_from) OVER w AS valid_to,
       * EXCLUDE (summary_id, week_dt, valid_from),
       coalesce(close_same_day <> lag(close_same_day) OVER w
                OR close_three_day <> lag(close_three_day) OVER w, false) AS flags_changed
FROM starts
WINDOW w AS (PARTITION BY summary_id, week_dt ORDER BY valid_from)
