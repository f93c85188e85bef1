-- uses: roster_ids, log_against_schedule
WITH days AS (
    SELECT prov_id, activity_date, coalesce(sum(outside), 0)::BIGINT AS outside_seconds
    FROM (
        SELECT prov_id, d::DATE AS activity_date
        FROM roster_ids, range(DATE '2023-12-24', DATE '2024-07-14', INTERVAL 1 DAY) dates(d)
    )
    LEFT JOIN log_against_schedule USING (prov_id, activity_date)
    GROUP BY ALL
)
SELECT *,
       (sum(outside_seconds) OVER (own ROWS 6 PRECEDING))::BIGINT AS seconds_7d,
       (sum(outside_seconds) OVER (own ROWS 27 PRECEDING))::BIGINT AS seconds_28d,
       (count(*) FILTER (outside_seconds > 0) OVER (own ROWS 27 PRECEDING))::INT AS days_worked_28d
FROM days
WINDOW own AS (PARTITION BY prov_id ORDER BY activity_date)
