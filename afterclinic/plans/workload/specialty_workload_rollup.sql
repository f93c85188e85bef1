-- uses: provider_roster, slot_credits, log_against_schedule
SELECT CASE grouping(specialty, prov_type) WHEN 0 THEN 'type' WHEN 1 THEN 'specialty' ELSE 'all' END
           AS grain,
       specialty, prov_type, count(*) AS providers,
       coalesce(sum(minutes), 0)::BIGINT AS scheduled_minutes,
       coalesce(sum(active), 0)::BIGINT AS active_seconds,
       coalesce(sum(outside), 0)::BIGINT AS outside_seconds,
       if(active_seconds > 0, outside_seconds / active_seconds, NULL) AS outside_share
FROM provider_roster
LEFT JOIN (SELECT prov_id, sum(credited_minutes) AS minutes FROM slot_credits GROUP BY ALL)
    USING (prov_id)
LEFT JOIN (
    SELECT prov_id, sum(seconds) AS active, sum(outside) AS outside
    FROM log_against_schedule GROUP BY ALL
) USING (prov_id)
GROUP BY ROLLUP (specialty, prov_type)
