-- uses: provider_week_panel
WITH baselines AS (
    SELECT prov_id, specialty_code, adoption_week,
           sum(scheduled_minutes) AS minutes, sum(outside_seconds) AS outside
    FROM provider_week_panel JOIN provider_specialties USING (prov_id)
    WHERE line = 1 AND week_start < DATE '2024-03-03'
    GROUP BY ALL HAVING minutes > 0
), pairs AS (
    SELECT a.prov_id AS adopter_id, c.prov_id AS control_id, specialty_code,
           (60 * abs(a.minutes - c.minutes) + abs(a.outside - c.outside))::BIGINT AS distance
    FROM baselines a JOIN baselines c USING (specialty_code)
    WHERE a.adoption_week IS NOT NULL AND c.adoption_week IS NULL
)
SELECT adopter_id,
       (row_number() OVER (PARTITION BY adopter_id ORDER BY distance, control_id))::INT AS place,
       control_id, specialty_code, distance
FROM pairs
QUALIFY place <= 3
