-- uses: roster_ids, specialty_columns
SELECT prov_id, prov_name,
       CASE lower(rtrim(prov_type, ' '))
           WHEN 'physician assistant' THEN 'APP'
           WHEN 'nurse practitioner' THEN 'APP'
           WHEN 'fellow' THEN 'Fellow'
           ELSE prov_type END AS prov_type,
       user_id,
       (SELECT login FROM employees e WHERE e.user_id = p.user_id) AS user_name,
       specialty, subspecialty
FROM roster_ids JOIN providers p USING (prov_id) JOIN specialty_columns USING (prov_id)
