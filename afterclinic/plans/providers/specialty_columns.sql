WITH named AS (SELECT * FROM provider_specialties LEFT JOIN specialties USING (specialty_code))
SELECT prov_id, one.name AS specialty, coalesce(two.name, '(None Listed)') AS subspecialty
FROM (SELECT * FROM named WHERE line = 1) one
FULL JOIN (SELECT * FROM named WHERE line = 2) two USING (prov_id)
