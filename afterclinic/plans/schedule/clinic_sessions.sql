-- A slot belongs to the latest session that opened at or before its start.
-- uses: offered_slots
WITH spans AS (
    SELECT * FROM offered_slots WHERE slot_length > 0 AND prov_id IS NOT NULL
), depths AS (
    SELECT prov_id, moment, count(*) AS depth
    FROM (SELECT prov_id, unnest(range(starts, ends, INTERVAL 1 MINUTE)) AS moment FROM spans)
    GROUP BY ALL
), openings AS (
    SELECT prov_id, moment AS session_start FROM depths
    EXCEPT
    SELECT prov_id, moment + INTERVAL 1 MINUTE FROM depths
)
SELECT s.prov_id, session_start, max(ends) AS session_end, count(*) AS slot_count,
       sum(slot_length)::BIGINT AS offered_minutes, max(depth) AS peak_slots
FROM spans s
JOIN depths d ON d.prov_id = s.prov_id AND moment = starts
ASOF JOIN openings o ON o.prov_id = s.prov_id AND starts >= session_start
GROUP BY ALL
