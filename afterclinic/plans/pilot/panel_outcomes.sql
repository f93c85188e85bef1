-- The panel with one row per outcome measure, null values included.
-- uses: provider_week_panel
SELECT prov_id, week_start, adoption_week, use_share,
       unnest(['active_per_8h', 'outside_per_8h', 'close_days']) AS measure,
       unnest([active_per_8h, outside_per_8h, close_days]) AS outcome
FROM provider_week_panel
