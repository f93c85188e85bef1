"""Registry of queries by name and subject. Each is called as `query(spark, source)`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from afterclinic.jobs import (
    closure_history,
    closure_restatements,
    hourly_catalog,
    hourly_history,
    monthly,
    panel_release,
    purge,
    rollout_waves,
    schedule_changes,
    utilization_history,
)
from afterclinic.plans.adoption import persistence, spread, uptake
from afterclinic.plans.closure import departments, series
from afterclinic.plans.models import (
    benefit,
    clusters,
    components,
    fixed_effects,
    mixed_effects,
    predictions,
    selection,
)
from afterclinic.plans.pilot import (
    activities,
    changes,
    controls,
    correlations,
    panel,
    weights,
)
from afterclinic.plans.profiles import sketches
from afterclinic.plans.providers import identity, roster
from afterclinic.plans.quality import audit, reconciliation
from afterclinic.plans.reports import closure, hourly, utilization
from afterclinic.plans.schedule import capacity, coverage, offered
from afterclinic.plans.workload import outside, specialties, trends
from afterclinic.streaming import accounts, activity, closure_status, weekly_use

Query = Callable[..., DataFrame]

SUBJECTS: dict[str, list[Query]] = {
    "Reports": [
        hourly.hourly_activity,
        closure.chart_closure_weekly,
        utilization.ambient_utilization_weekly,
    ],
    "Layers of the reports": [
        offered.open_slots,
        hourly.classified_activity,
        hourly.active_minutes,
        hourly.minutes_by_activity,
        hourly.outside_hours_minutes,
        hourly.zero_padding,
        closure.metric_series,
        closure.resolve_metric_targets,
        closure.closure_measures,
        utilization.eligible_encounters,
        utilization.weekly_adoption,
    ],
    "Jobs": [
        monthly.monthly_report_run,
        hourly_history.hourly_activity_publish,
        hourly_history.hourly_activity_late_merge,
        hourly_history.hourly_activity_refresh,
        hourly_catalog.hourly_activity_catalog,
        hourly_catalog.hourly_activity_revisions,
        closure_history.chart_closure_upsert,
        utilization_history.utilization_incremental_merge,
        schedule_changes.schedule_change_merge,
        closure_restatements.closure_restatement_history,
        panel_release.study_panel_release,
        purge.provider_data_purge,
        rollout_waves.rollout_wave_assignment,
    ],
    "Data quality": [
        audit.source_quality_audit,
        audit.load_lag_profile,
        reconciliation.activity_seconds_reconciliation,
        reconciliation.slot_minutes_reconciliation,
        reconciliation.session_reconciliation,
        reconciliation.closure_reconciliation,
        sketches.approx_activity_quantiles,
        sketches.approx_activity_reach,
        sketches.approx_heavy_accounts,
    ],
    "Providers": [
        roster.provider_roster,
        roster.specialty_columns,
        identity.account_identity_groups,
    ],
    "Schedules": [
        offered.open_slot_containment,
        offered.scheduled_minutes,
        offered.scheduled_minutes_split_midnight,
        coverage.provider_hour_calendar,
        coverage.unscheduled_weeks,
        coverage.low_volume_months,
        coverage.clinic_days,
        coverage.clinic_flags,
        capacity.clinic_sessions,
        capacity.slot_fill_rate,
    ],
    "Workload": [
        outside.workload_per_eight_hours,
        outside.outside_hours_breakdown,
        outside.top_outside_activities,
        outside.outside_minutes_prorated,
        trends.workload_month_over_month,
        trends.rolling_outside_hours,
        trends.outside_hours_spikes,
        trends.days_without_rest,
        specialties.specialty_workload_rollup,
        specialties.specialty_peer_percentiles,
        specialties.weekday_hour_heatmap,
    ],
    "Chart closure": [
        departments.department_closure_weekly,
        departments.slowest_closers,
        series.closure_slow_runs,
        series.closure_band_transitions,
        series.closure_whole_day_flags,
        series.closure_trend_break,
    ],
    "Adoption": [
        uptake.adoption_curve,
        uptake.utilization_cube,
        persistence.adopter_weekly_use,
        persistence.adoption_retention_cohorts,
        persistence.utilization_drop_alerts,
        persistence.discontinuation_survival,
        spread.colleague_adoption_spread,
    ],
    "Pilot evaluation": [
        panel.provider_week_panel,
        changes.pilot_before_after,
        changes.pilot_bootstrap_interval,
        changes.utilization_dose_response,
        controls.pilot_difference_in_differences,
        controls.pilot_event_study,
        controls.matched_controls,
        activities.activity_time_shift,
        correlations.panel_correlations,
        weights.adopter_raking_weights,
    ],
    "Models": [
        fixed_effects.pilot_fixed_effects,
        mixed_effects.pilot_mixed_effects,
        selection.baseline_balance,
        selection.matched_pilot_effect,
        selection.propensity_weighted_effect,
        predictions.adoption_propensity,
        predictions.outside_hours_forecast,
        predictions.slow_closure_risk,
        benefit.rollout_benefit_prediction,
        clusters.work_pattern_clusters,
        components.activity_mix_components,
    ],
    "Streams": [
        activity.stream_active_minutes,
        activity.stream_outside_hours_alerts,
        accounts.stream_log_dedup,
        accounts.stream_work_sessions,
        weekly_use.stream_weekly_utilization,
        closure_status.stream_closure_status,
    ],
}

QUERIES: dict[str, Query] = {
    q.__name__: q for queries in SUBJECTS.values() for q in queries
}
