-- uses: closure_weeks
SELECT summary_id, week_dt AS latest_week, days AS mean_days,
       (days <= 1)::INT AS close_same_day, (days <= 3)::INT AS close_three_day,
       lag(week_dt) OVER own AS previous_week, lag(days) OVER own AS previous_mean_days
FROM closure_weeks
WINDOW own AS (PARTITION BY summary_id ORDER BY week_dt)
QUALIFY lead(week_dt) OVER own IS NULL
