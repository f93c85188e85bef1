-- uses: pilot_weeks
SELECT *, baseline_share - 3 * sqrt(baseline_share * (1 - baseline_share) / total_encounters)
              AS lower_limit
FROM (
    SELECT w.visit_prov_id, w.week_start, w.total AS total_encounters, w.used / w.total AS use_share,
           sum(b.total)::BIGINT AS baseline_encounters, sum(b.used) / sum(b.total) AS baseline_share
    FROM pilot_weeks w
    JOIN pilot_weeks b ON b.visit_prov_id = w.visit_prov_id
                      AND w.week_start - b.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)
WHERE baseline_encounters >= 20 AND lower_limit - use_share > 1e-9
