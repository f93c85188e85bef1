-- The hourly reports of January to June 2024.
-- uses: scheduled_minutes, log_against_schedule, roster_ids
WITH parts(report_month, activity_prov_id, activity_date, activity_hour, id, activity_type, seconds) AS (
    SELECT date_trunc('month', scheduled_date)::DATE, prov_id, scheduled_date, scheduled_hour,
           -999, 'AMB', 60 * scheduled_minutes
    FROM scheduled_minutes
    UNION ALL
    SELECT month_start, prov_id, activity_date, activity_hour,
           unnest([activity_id, -998, if(is_outside, -997, NULL)]), activity_type, seconds
    FROM log_against_schedule
    UNION ALL
    SELECT m::DATE, prov_id, (last_day(m) - to_months(back::INT))::DATE, 12, id, 'PAD', 0
    FROM roster_ids, range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) months(m),
         range(2) steps(back), range(-999, -996) ids(id)
)
SELECT report_month, activity_prov_id, activity_date, activity_hour,
       id::DECIMAL(18, 0) AS activity_id,
       ((sum(seconds) * 1000000 // 60)::DECIMAL(18, 0) * 0.000001)::DECIMAL(17, 6) AS activity_minutes,
       activity_type
FROM parts
WHERE id IS NOT NULL AND report_month BETWEEN DATE '2024-01-01' AND DATE '2024-06-01'
GROUP BY ALL
