-- uses: pilot_weeks
WITH followed AS (
    SELECT visit_prov_id, min(week_start) AS cohort_week,
           unnest(generate_series(cohort_week, (SELECT max(week_start) FROM pilot_weeks),
                                  INTERVAL 7 DAY))::DATE AS week_start
    FROM pilot_weeks WHERE used > 0 GROUP BY visit_prov_id
)
SELECT visit_prov_id, week_start, ((week_start - cohort_week) // 7)::INT AS weeks_since,
       coalesce(total, 0) AS total_encounters, coalesce(used, 0) AS ambient_encounters,
       used / total AS use_share,
       sum(used) OVER to_date / sum(total) OVER to_date AS cumulative_share
FROM followed LEFT JOIN pilot_weeks USING (visit_prov_id, week_start)
WINDOW to_date AS (PARTITION BY visit_prov_id ORDER BY week_start)
