-- Within a run, a week's place among all weeks, its place among slow weeks and its date keep step.
-- uses: closure_weeks
WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY summary_id ORDER BY week_dt) AS among_all,
           row_number() OVER (PARTITION BY summary_id, days > 3 ORDER BY week_dt) AS among_slow,
           week_dt - lag(week_dt) OVER (PARTITION BY summary_id ORDER BY week_dt) AS gap
    FROM closure_weeks
), stepped AS (
    SELECT *, count(*) FILTER (gap <> 7) OVER (PARTITION BY summary_id ORDER BY week_dt) AS skips
    FROM placed
)
SELECT summary_id, min(week_dt) AS first_week, max(week_dt) AS last_week, user_target,
       count(*)::INT AS run_weeks, sum(sample_size)::BIGINT AS closed_encounters,
       max(days) AS worst_days
FROM stepped
WHERE days > 3
GROUP BY summary_id, user_target, among_all - among_slow, skips
HAVING count(*) >= 3
