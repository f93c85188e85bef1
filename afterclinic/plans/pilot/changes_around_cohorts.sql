-- Every provider's change around every week in which anyone adopted.
-- uses: panel_outcomes
SELECT measure, cohort, prov_id, adoption_week,
       avg(outcome) FILTER (week_start > cohort) - avg(outcome) FILTER (week_start < cohort) AS change
FROM panel_outcomes, (SELECT DISTINCT adoption_week AS cohort FROM panel_outcomes)
GROUP BY ALL
HAVING change IS NOT NULL
