-- uses: provider_week_panel
WITH waiting AS (
    SELECT prov_id, sum(outside_seconds)::BIGINT AS outside_seconds
    FROM provider_week_panel WHERE adoption_week IS NULL
    GROUP BY prov_id HAVING sum(encounters) > 0
), ranked AS (
    SELECT prov_id, specialty_code, outside_seconds, row_number() OVER (
               PARTITION BY specialty_code ORDER BY outside_seconds DESC, prov_id) - 1 AS turn
    FROM waiting LEFT JOIN (FROM provider_specialties WHERE line = 1) USING (prov_id)
), placed AS (
    SELECT * EXCLUDE (turn), (turn // 4 + 1)::INT AS block, (turn % 4 + 1)::INT AS place FROM ranked
)
SELECT placed.*, wave::INT AS wave
FROM placed, range(1, 5) AS waves(wave)
QUALIFY place = row_number() OVER (
    PARTITION BY prov_id ORDER BY sha256(concat('1:', specialty_code, ':', block, ':', wave)))
