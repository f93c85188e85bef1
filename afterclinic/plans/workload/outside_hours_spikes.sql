-- uses: log_against_schedule
WITH weeks AS (
    SELECT prov_id, week_start, sum(outside)::BIGINT AS outside_seconds
    FROM log_against_schedule GROUP BY ALL
), norms AS (
    SELECT prov_id, median(outside_seconds::DOUBLE) AS median_seconds,
           mad(outside_seconds::DOUBLE) AS mad_seconds
    FROM weeks GROUP BY ALL HAVING count(*) >= 8
)
SELECT * FROM weeks JOIN norms USING (prov_id)
WHERE mad_seconds > 0 AND outside_seconds - median_seconds > 4 * mad_seconds
