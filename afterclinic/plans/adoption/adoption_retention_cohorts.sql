-- uses: adopter_weekly_use
SELECT week_start - 7 * weeks_since AS cohort_week, weeks_since, count(*) AS cohort_size,
       count(use_share) AS working_providers,
       count(*) FILTER (use_share > 0) AS using_providers,
       avg((ambient_encounters > 0)::INT) AS retention
FROM adopter_weekly_use
GROUP BY ALL
