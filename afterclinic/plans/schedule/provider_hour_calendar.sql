-- 2024 does not begin on a Sunday, so its week numbers are one above %U.
-- uses: roster_ids
SELECT prov_id, t::DATE AS base_date, hour(t)::INT AS base_hour,
       year(t) || (strftime(t, '%U')::INT + 1) AS week_key,
       base_date - dayofweek(t)::INT AS week_start,
       DATE '2024-06-01' AS month_start
FROM roster_ids, range(TIMESTAMP '2024-06-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) hours(t)
