-- uses: closure_series, pilot_weeks
WITH members AS (
    SELECT DISTINCT prov_id, department_id
    FROM closure_series
    JOIN departments ON department_id = department_target
    JOIN employees ON user_id = user_target
), colleagues AS (
    SELECT DISTINCT a.prov_id, b.prov_id AS colleague
    FROM members a JOIN members b USING (department_id)
    WHERE a.prov_id <> b.prov_id
), adoptions AS (
    SELECT visit_prov_id, min(week_start) AS adopted FROM pilot_weeks WHERE used > 0 GROUP BY ALL
), exposures AS (
    SELECT w.visit_prov_id, w.week_start, own.adopted = w.week_start AS adopts,
           count(*) FILTER (theirs.adopted < w.week_start) / nullif(count(colleague), 0) AS exposure
    FROM pilot_weeks w
    LEFT JOIN adoptions own ON own.visit_prov_id = w.visit_prov_id
    LEFT JOIN colleagues ON prov_id = w.visit_prov_id
    LEFT JOIN adoptions theirs ON theirs.visit_prov_id = colleague
    WHERE own.adopted IS NULL OR w.week_start <= own.adopted
    GROUP BY w.visit_prov_id, w.week_start, own.adopted
)
SELECT week_start, ceil(4 * exposure)::INT AS exposure_band, count(*) AS at_risk,
       count(*) FILTER (adopts) AS new_adopters, new_adopters / at_risk AS adoption_rate,
       avg(exposure) AS mean_exposure
FROM exposures
GROUP BY week_start, exposure_band
