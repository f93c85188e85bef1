WITH audited(table_name, whole_row, missing, orphan, plausible) AS (
    SELECT 'providers', to_json(t), user_id IS NULL,
           user_id NOT IN (SELECT user_id FROM employees), true
    FROM providers t
    UNION ALL
    SELECT 'employees', to_json(t), prov_id IS NULL,
           prov_id NOT IN (SELECT prov_id FROM providers), true
    FROM employees t
    UNION ALL
    SELECT 'provider_specialties', to_json(t), specialty_code IS NULL,
           specialty_code NOT IN (SELECT specialty_code FROM specialties), true
    FROM provider_specialties t
    UNION ALL
    SELECT 'slots', to_json(t), prov_id IS NULL, prov_id NOT IN (SELECT prov_id FROM providers),
           slot_start IS NOT NULL AND slot_length BETWEEN 1 AND 1439
    FROM slots t
    UNION ALL
    SELECT 'activity_log', to_json(t), user_id IS NULL, user_id NOT IN (SELECT user_id FROM employees),
           activity_ts IS NOT NULL AND active_seconds BETWEEN 0 AND 3600
    FROM activity_log t
    UNION ALL
    SELECT 'encounters', to_json(t), visit_prov_id IS NULL,
           visit_prov_id NOT IN (SELECT prov_id FROM providers),
           encounter_date IS NOT NULL AND encounter_type IS NOT NULL
    FROM encounters t
    UNION ALL
    SELECT 'ambient_sessions', to_json(t), encounter_id IS NULL,
           encounter_id NOT IN (SELECT encounter_id FROM encounters), true
    FROM ambient_sessions t
    UNION ALL
    SELECT 'metric_summaries', to_json(t), definition_id IS NULL,
           definition_id NOT IN (SELECT definition_id FROM metric_definitions), true
    FROM metric_summaries t
    UNION ALL
    SELECT 'weekly_metrics', to_json(t), summary_id IS NULL,
           summary_id NOT IN (SELECT summary_id FROM metric_summaries),
           sum_seconds IS NOT NULL AND sample_size >= 1
    FROM weekly_metrics t
)
SELECT table_name, count(whole_row) AS row_count,
       count(whole_row) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) FILTER (missing) AS null_refs,
       count(*) FILTER (orphan AND NOT missing) AS orphan_refs,
       count(whole_row) FILTER (plausible IS NOT TRUE) AS bad_values
FROM unnest(['providers', 'employees', 'provider_specialties', 'slots', 'activity_log', 'encounters',
             'ambient_sessions', 'metric_summaries', 'weekly_metrics']) listed(table_name)
LEFT JOIN audited USING (table_name)
GROUP BY ALL
