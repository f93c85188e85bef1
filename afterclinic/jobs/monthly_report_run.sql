-- uses: hourly_activity, chart_closure_weekly, ambient_utilization_weekly
SELECT 'hourly_activity' AS report, DATE '2024-07-15' AS as_of, count(*) AS row_count,
       count(DISTINCT activity_prov_id) AS subjects,
       min(activity_date) AS first_date, max(activity_date) AS last_date
FROM hourly_activity
UNION ALL
SELECT 'chart_closure_weekly', DATE '2024-07-15', count(*), count(DISTINCT user_id),
       min(week_dt), max(week_dt)
FROM chart_closure_weekly
UNION ALL
SELECT 'ambient_utilization_weekly', DATE '2024-07-15', count(*), count(DISTINCT visit_prov_id),
       min(week_start), max(week_start)
FROM ambient_utilization_weekly
