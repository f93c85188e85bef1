WITH departed AS (
    SELECT prov_id FROM providers WHERE active_status <> 1
), accounts AS (
    SELECT user_id FROM employees WHERE prov_id IN (FROM departed)
), contacts AS (
    SELECT encounter_id FROM encounters WHERE visit_prov_id IN (FROM departed)
), series AS (
    SELECT summary_id FROM metric_summaries
    WHERE tier1_target IN (FROM accounts) OR tier2_target IN (FROM accounts)
), fates(table_name, removed, blanked) AS (
    SELECT 'providers', prov_id IN (FROM departed), user_id IN (FROM accounts) FROM providers
    UNION ALL SELECT 'employees', prov_id IN (FROM departed), false FROM employees
    UNION ALL SELECT 'activity_log', user_id IN (FROM accounts), false FROM activity_log
    UNION ALL SELECT 'slots', prov_id IN (FROM departed), false FROM slots
    UNION ALL SELECT 'slot_loads', false, prov_id IN (FROM departed) FROM slot_loads
    UNION ALL SELECT 'encounters', visit_prov_id IN (FROM departed), false FROM encounters
    UNION ALL SELECT 'metric_summaries', summary_id IN (FROM series), false FROM metric_summaries
    UNION ALL SELECT 'weekly_metrics', summary_id IN (FROM series), false FROM weekly_metrics
    UNION ALL
    SELECT 'weekly_metric_loads', summary_id IN (FROM series), false FROM weekly_metric_loads
    UNION ALL
    SELECT 'ambient_sessions', encounter_id IN (FROM contacts), false FROM ambient_sessions
    UNION ALL
    SELECT 'provider_specialties', prov_id IN (FROM departed), false FROM provider_specialties
)
SELECT names.table_name, count(fates.table_name) AS rows_before,
       count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (blanked AND NOT removed) AS rows_blanked,
       rows_before - rows_removed AS rows_after
FROM unnest(['providers', 'employees', 'activity_log', 'slots', 'slot_loads', 'encounters',
             'metric_summaries', 'weekly_metrics', 'weekly_metric_loads', 'ambient_sessions',
             'provider_specialties']) AS names(table_name)
LEFT JOIN fates ON names.table_name = fates.table_name
GROUP BY names.table_name
