-- uses: closure_series
SELECT summary_id, department_id, department_name, user_id, name AS user_name, m.definition_id
FROM closure_series s
LEFT JOIN departments ON department_id = department_target
LEFT JOIN employees ON user_id = user_target
LEFT JOIN metric_definitions m ON m.definition_id = s.definition_id
