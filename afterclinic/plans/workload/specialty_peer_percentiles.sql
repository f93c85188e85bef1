-- uses: provider_roster, log_against_schedule
SELECT prov_id, month_start, specialty, outside_share,
       count(*) OVER peer_group AS peers,
       quantile_cont(outside_share, 0.25) OVER peer_group AS peer_p25,
       quantile_cont(outside_share, 0.5) OVER peer_group AS peer_median,
       quantile_cont(outside_share, 0.75) OVER peer_group AS peer_p75,
       percent_rank() OVER (peer_group ORDER BY outside_share) AS peer_rank
FROM (
    SELECT prov_id, month_start, sum(outside) / sum(seconds) AS outside_share
    FROM log_against_schedule GROUP BY ALL HAVING sum(seconds) > 0
)
JOIN provider_roster USING (prov_id)
WINDOW peer_group AS (PARTITION BY month_start, specialty)
