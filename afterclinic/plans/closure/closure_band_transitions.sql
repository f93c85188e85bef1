-- uses: closure_weeks
WITH banded AS (
    SELECT *, if(days <= 1, 'same_day', if(days <= 3, 'three_day', 'slower')) AS band
    FROM closure_weeks
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY phase, from_band) AS share
FROM (
    SELECT if(b.week_dt < DATE '2024-03-05', 'before', 'pilot') AS phase,
           a.band AS from_band, b.band AS to_band, count(*) AS transitions
    FROM banded a JOIN banded b ON b.summary_id = a.summary_id AND b.week_dt = a.week_dt + 7
    GROUP BY ALL
)
