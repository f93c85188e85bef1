-- uses: matched_controls, changes_around_cohorts
WITH pairs AS (
    SELECT a.measure, adopter_id, control_id, a.change AS own, c.change AS theirs,
           1 / count(*) OVER (PARTITION BY a.measure, adopter_id) AS weight
    FROM matched_controls
    JOIN changes_around_cohorts a ON a.prov_id = adopter_id AND a.cohort = a.adoption_week
    JOIN changes_around_cohorts c ON c.prov_id = control_id AND c.cohort = a.cohort
                                 AND c.measure = a.measure
), means AS (
    SELECT measure, count(DISTINCT adopter_id) AS adopters, count(DISTINCT control_id) AS controls,
           weighted_avg(own, weight) AS adopter_change, weighted_avg(theirs, weight) AS control_change
    FROM unnest(['active_per_8h', 'outside_per_8h', 'close_days']) measures(measure)
    LEFT JOIN pairs USING (measure)
    GROUP BY measure
), influences AS (
    SELECT measure,
           if(grouping(adopter_id) = 0, sum(weight * (own - adopter_change) / adopters),
              sum(weight * (theirs - control_change) / adopters)) AS influence
    FROM pairs JOIN means USING (measure)
    GROUP BY GROUPING SETS ((measure, adopter_id), (measure, control_id))
)
SELECT *, adopter_change - control_change AS effect,
       (SELECT sqrt(sum(influence ^ 2)) FROM influences i
        WHERE i.measure = means.measure AND least(adopters, controls) > 1) AS std_error
FROM means
