-- uses: visits
WITH adopters AS (
    SELECT visit_prov_id, min(encounter_date) AS adopted FROM visits WHERE ambient GROUP BY ALL
), visit_counts AS (
    SELECT count(*) FILTER (encounter_date < adopted) AS visits_before,
           count(*) FILTER (encounter_date >= adopted) AS visits_after
    FROM visits JOIN adopters USING (visit_prov_id)
), totals AS (
    SELECT activity_id,
           coalesce(sum(active_seconds) FILTER (activity_ts < adopted), 0)::BIGINT AS seconds_before,
           coalesce(sum(active_seconds) FILTER (activity_ts >= adopted), 0)::BIGINT AS seconds_after
    FROM activity_log JOIN employees USING (user_id) JOIN adopters ON visit_prov_id = prov_id
    WHERE activity_ts IS NOT NULL AND activity_id IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*,
       seconds_before / nullif(visits_before, 0) AS per_visit_before,
       seconds_after / nullif(visits_after, 0) AS per_visit_after,
       if(per_visit_before > 0, per_visit_after / per_visit_before - 1, NULL) AS change_ratio
FROM totals, visit_counts
