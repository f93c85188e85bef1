-- uses: provider_week_panel
WITH names AS (
    SELECT unnest(['active_per_8h', 'close_days', 'outside_per_8h', 'use_share']) AS measure
), cells AS (
    SELECT prov_id, week_start, measure, reading FROM provider_week_panel
    UNPIVOT (reading FOR measure IN (active_per_8h, close_days, outside_per_8h, use_share))
), pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.reading AS x, b.reading AS y
    FROM cells a JOIN cells b USING (prov_id, week_start)
), ranked AS (
    SELECT *,
           rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS twice_rank_x,
           rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS twice_rank_y
    FROM pairs WINDOW pair AS (PARTITION BY measure_a, measure_b)
)
SELECT measure_a, measure_b, count(x) AS provider_weeks,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(twice_rank_x, twice_rank_y), NULL) AS spearman
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM names a JOIN names b ON a.measure < b.measure)
LEFT JOIN ranked USING (measure_a, measure_b)
GROUP BY ALL
