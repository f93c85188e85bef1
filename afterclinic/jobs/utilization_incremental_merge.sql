-- Recounts everything received after each batch, and looks for the batches that made a difference.
-- uses: visits
WITH snapshots AS (
    SELECT visit_prov_id, week_start, batch, count(*) AS total,
           count(*) FILTER (first_session <= cutoff) AS used
    FROM visits
    LEFT JOIN (
        SELECT encounter_id, min(coalesce(loaded_on, DATE 'infinity')) AS first_session
        FROM ambient_sessions GROUP BY ALL
    ) USING (encounter_id)
    JOIN (VALUES (1, DATE '2024-04-30'), (2, DATE '2024-05-31'), (3, DATE '2024-06-30'),
                 (4, DATE 'infinity')) batches(batch, cutoff)
      ON coalesce(loaded_on, DATE 'infinity') <= cutoff
    WHERE in_pilot
    GROUP BY ALL
), versions AS (
    SELECT visit_prov_id, week_start, total, used, min(batch) AS batch
    FROM snapshots WHERE used > 0 GROUP BY ALL
)
SELECT visit_prov_id, week_start, max(used) AS total_amb_encounters, max(total) AS total_encounters,
       max(used) / max(total) AS perc, min(batch) AS first_batch, max(batch) AS last_batch
FROM versions
GROUP BY ALL
