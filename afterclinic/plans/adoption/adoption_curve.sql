-- uses: pilot_weeks
WITH uses AS (
    SELECT week_start,
           week_start - lag(week_start) OVER own AS since_last,
           lead(week_start) OVER own - week_start AS until_next
    FROM pilot_weeks WHERE used > 0
    WINDOW own AS (PARTITION BY visit_prov_id ORDER BY week_start)
)
SELECT week_start, count(*) AS working_providers, count(*) FILTER (used > 0) AS using_providers,
       (SELECT count(*) FROM uses u WHERE u.week_start = w.week_start AND since_last IS NULL)
           AS new_adopters,
       (SELECT count(*) FROM uses u WHERE u.week_start = w.week_start AND since_last > 7)
           AS returning_providers,
       (SELECT count(*) FROM uses u
        WHERE u.week_start + 7 = w.week_start AND until_next IS DISTINCT FROM 7) AS lapsed_providers,
       (SELECT count(*) FROM uses u WHERE u.week_start <= w.week_start AND since_last IS NULL)
           AS cumulative_adopters,
       sum(used) / sum(total) AS use_share
FROM pilot_weeks w
GROUP BY week_start
