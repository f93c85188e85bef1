-- uses: visits
WITH followed AS (
    SELECT * FROM visits WHERE in_pilot AND visit_prov_id IS NOT NULL
), adopters AS (
    SELECT (max(encounter_date) - min(encounter_date))::INT AS days_used,
           (SELECT max(encounter_date) FROM followed) - max(encounter_date) >= 28 AS ended
    FROM followed WHERE ambient GROUP BY visit_prov_id
), steps AS (
    SELECT days_used, (SELECT count(*) FROM adopters b WHERE b.days_used >= a.days_used) AS at_risk,
           count(*) FILTER (ended) AS stopped, count(*) FILTER (NOT ended) AS censored
    FROM adopters a GROUP BY days_used
)
SELECT *, product(1 - stopped / at_risk) OVER (ORDER BY days_used) AS survival FROM steps
