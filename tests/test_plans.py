"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from afterclinic.catalog import QUERIES, SUBJECTS
from afterclinic.operators import joins
from afterclinic.operators.activity import provider_hours
from afterclinic.plans.pilot.controls import matched_controls
from afterclinic.plans.pilot.panel import BASELINE_FACT_BUILDERS, build_panel
from afterclinic.plans.reports.closure import chart_closure_weekly
from afterclinic.plans.reports.hourly import hourly_report, typed_activity
from afterclinic.plans.workload.outside import top_outside_activities
from afterclinic.sources.extracts import Extracts
from afterclinic.study import PILOT

DESCRIPTIVE_SECTIONS = [
    "Layers of the reports",
    "Schedules",
    "Workload",
    "Chart closure",
    "Adoption",
]


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def find_scans_with_column(column: str, plan: str) -> list[str]:
    """Return the column list of each Parquet scan that reads the given column."""
    return [
        scan
        for scan in re.findall(r"FileScan parquet \[(.*?)]", plan)
        if column in scan
    ]


def get_log_shuffle_keys(frame) -> list[str]:
    """Return the partition keys of each activity log shuffle, in execution order."""

    def walk(node) -> list[str] | None:
        line = node.simpleString(100)
        children = node.children()
        if line.startswith("FileScan"):
            return [] if "activity_ts" in line else None
        node_keys = re.findall(
            r"^Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", line)
        )
        child_keys = [walk(children.apply(i)) for i in range(children.size())]
        return next((keys + node_keys for keys in child_keys if keys is not None), None)

    return walk(frame._jdf.queryExecution().executedPlan().initialPlan())


@pytest.fixture
def computed_early(spark, monkeypatch) -> list:
    """Capture checkpointed or written DataFrames, whose lineage is absent from later plans."""
    df_class, captured_dfs = type(spark.range(0)), []

    def spy_on(method):
        return lambda frame: captured_dfs.append(frame.select("*")) or method(frame)

    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return captured_dfs


@pytest.mark.parametrize(
    "query", [query for name in DESCRIPTIVE_SECTIONS for query in SUBJECTS[name]]
)
def test_plan_requires_no_broadcast_cartesian_product_or_python_udf(
    cluster_like, tiny, computed_early, query
):
    plan = "".join(map(plan_of, [query(cluster_like, tiny), *computed_early]))
    assert not re.search("Broadcast|CartesianProduct|Python|InPandas", plan)
    assert len(find_scans_with_column("activity_ts", plan)) <= 1


def test_hourly_report_scans_fact_tables_once_and_shuffles_once(spark, tiny):
    plan = plan_of(hourly_report(Extracts(spark, tiny), PILOT.report_month))
    assert (
        len(find_scans_with_column("activity_ts", plan))
        == len(find_scans_with_column("slot_start", plan))
        == 1
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(activity_ts,2024-06-01" in plan


def test_hourly_report_shuffles_log_twice_without_broadcast(cluster_like, large):
    report = hourly_report(Extracts(cluster_like, large), PILOT.report_month)
    account_keys, hour_keys = get_log_shuffle_keys(report)
    assert account_keys == "user_id, salt" and hour_keys.startswith(
        "prov_id, day, hour, activity_id"
    )
    (columns,) = find_scans_with_column("activity_ts", plan_of(report))
    assert "loaded_on" not in columns


def test_busiest_account_is_spread_across_partitions(cluster_like, large):
    activity_df = typed_activity(Extracts(cluster_like, large), PILOT.report_month)
    activity_pdf = activity_df.select(
        "prov_id", spark_partition_id().alias("task")
    ).toPandas()
    partition_ids = activity_pdf.task[
        activity_pdf.prov_id == activity_pdf.prov_id.mode()[0]
    ]
    assert (
        partition_ids.nunique() > 1
        and partition_ids.value_counts(normalize=True).max() < 0.7
    )


def test_top_activities_shuffle_log_by_hour(cluster_like, tiny, computed_early):
    top_outside_activities(cluster_like, tiny)
    assert get_log_shuffle_keys(computed_early[-1])[0] == "user_id, day, hour"


def test_matching_checkpoints_only_shuffled_dataframes(
    cluster_like, tiny, computed_early
):
    matched_controls(cluster_like, tiny)
    assert computed_early and all(
        "Exchange" in plan_of(frame) for frame in computed_early
    )


def test_small_joined_lookup_is_broadcast_without_hot_key_detection(
    spark, large, monkeypatch
):
    monkeypatch.delattr(joins, "_pieces")
    assert "Exchange hashpartitioning" not in plan_of(
        chart_closure_weekly(spark, large)
    )


def test_panel_prunes_log_scan_to_three_columns(spark, tiny):
    (columns,) = find_scans_with_column(
        "activity_ts", plan_of(build_panel(Extracts(spark, tiny), PILOT))
    )
    assert re.sub(r"#\d+", "", columns) == "user_id,activity_ts,active_seconds"


def test_baseline_panel_pushes_date_filter_down_to_log_scan(spark, tiny):
    plan = plan_of(build_panel(Extracts(spark, tiny), PILOT, BASELINE_FACT_BUILDERS))
    assert re.search(r"Filter .*activity_ts#\d+ < 2024-03-03 00:00:00", plan)


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_log_is_partially_aggregated_before_first_shuffle(request, tiny, session):
    plan = plan_of(provider_hours(Extracts(request.getfixturevalue(session), tiny)))
    plan_above_scan = plan[
        : re.search(r"FileScan parquet \[user_id#\d+,activity_ts", plan).start()
    ]
    assert "partial_sum" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_every_query_is_documented_and_requires_only_session_and_source():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in QUERIES.items():
        assert inspect.getdoc(query) and f"`{name}`" in readme
        inspect.signature(query).bind("spark", "source")
