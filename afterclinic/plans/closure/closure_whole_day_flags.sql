-- uses: closure_weeks
SELECT week_dt, count(*) AS series_count,
       count(*) FILTER (days <= 1) AS same_day_exact,
       count(*) FILTER (trunc(days) <= 1) AS same_day_whole,
       count(*) FILTER (days <= 3) AS three_day_exact,
       count(*) FILTER (trunc(days) <= 3) AS three_day_whole
FROM closure_weeks
GROUP BY ALL
