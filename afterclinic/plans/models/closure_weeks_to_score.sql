-- uses: closure_weeks
SELECT summary_id, week_dt, (days > 3)::INT AS slow,
       lag(slow) OVER (PARTITION BY summary_id ORDER BY week_dt) AS previous_slow
FROM closure_weeks
QUALIFY week_dt > DATE '2024-06-01' AND previous_slow IS NOT NULL
