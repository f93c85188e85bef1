-- uses: weekly_adoption
SELECT visit_prov_id, prov_name, w.* EXCLUDE (visit_prov_id)
FROM weekly_adoption w LEFT JOIN providers ON prov_id = visit_prov_id
ORDER BY perc DESC
