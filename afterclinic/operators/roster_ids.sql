SELECT prov_id
FROM providers
WHERE active_status = 1 AND source_type = 1
  AND prov_id IN (SELECT prov_id FROM provider_specialties WHERE line IN (1, 2))
