-- uses: roster_ids, slot_credits, log_against_schedule
WITH parts(prov_id, month_start, measure, seconds) AS (
    SELECT prov_id, month_start, 'scheduled', credited_minutes * 60 FROM slot_credits
    UNION ALL SELECT prov_id, month_start, 'active', seconds FROM log_against_schedule
    UNION ALL SELECT prov_id, month_start, 'outside', outside FROM log_against_schedule
    UNION ALL SELECT prov_id, m::DATE, unnest(['scheduled', 'active', 'outside']), 0
    FROM roster_ids, range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) months(m)
), totals AS (
    SELECT prov_id, month_start, measure, sum(seconds)::BIGINT AS total_seconds
    FROM parts WHERE month_start BETWEEN DATE '2024-01-01' AND DATE '2024-06-01' GROUP BY ALL
)
SELECT t.*, p.total_seconds AS previous_seconds,
       if(previous_seconds > 0, (t.total_seconds - previous_seconds) / previous_seconds, NULL)
           AS change_ratio
FROM totals t
LEFT JOIN totals p ON p.prov_id = t.prov_id AND p.measure = t.measure
                  AND p.month_start + INTERVAL 1 MONTH = t.month_start
