SELECT summary_id, definition_id, tier2_target AS user_target,
       try_cast(nullif(regexp_extract(tier1_target, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1), '')
                AS BIGINT) AS department_target
FROM metric_summaries
WHERE definition_id = 50019 AND rtrim(summary_level, ' ') = '3^5'
