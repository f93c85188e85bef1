"""Tests that force large-input query plans on small extracts and check results are unchanged."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, greatest, lit, udf

from afterclinic.jobs.hourly_catalog import (
    hourly_catalog_table,
    publish_to_catalog,
    diff_revisions,
)
from afterclinic.jobs.purge import ExtractStore
from afterclinic.jobs.schedule_changes import schedule_change_merge
from afterclinic.operators import dealing
from afterclinic.operators.joins import join_lookup
from afterclinic.plans.models.selection import baseline_balance
from afterclinic.plans.pilot.panel import BASELINE_FACT_BUILDERS, build_panel
from afterclinic.plans.quality.audit import source_quality_audit
from afterclinic.plans.reports.hourly import hourly_report
from afterclinic.plans.workload.outside import top_outside_activities
from afterclinic.sources.extracts import Extracts
from afterclinic.sources.writing import MAX_OPEN_FILES, write_partitioned
from afterclinic.study import PILOT
from tests.compare import assert_same_rows, run_spec
from tests.extracts import make_log_row, make_roster, slot, write_extracts


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def early_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of DataFrames that are checkpointed or written."""
    df_class, plans = type(spark.range(0)), []

    def spy_on(method):
        return lambda df: plans.append(get_executed_plan(df.select("*"))) or method(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return plans


@pytest.fixture
def small_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    return session


def test_large_schedule_in_small_files_is_not_broadcast(
    small_broadcasts, tmp_path, early_plans
):
    prov_ids = [f"P{n}" for n in range(40)]
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200)]
    source = write_extracts(
        tmp_path,
        slots=[
            slot(f"{day} 09:00", 30, prov_id) for prov_id in prov_ids for day in days
        ],
        activity_log=[
            make_log_row(f"2024-06-03 {h:02}:00", h, 60 + h, user_id="P1")
            for h in range(12)
        ],
        **make_roster(dict.fromkeys(prov_ids, ("Neurology", None))),
    )
    result_df = top_outside_activities(small_broadcasts, source)
    (schedule_join,) = [
        line
        for line in early_plans[-1].splitlines()
        if "Join [" in line and "day#" in line
    ]
    assert "SortMergeJoin" in schedule_join
    assert_same_rows(result_df, run_spec(source, "top_outside_activities"))


def test_lookup_is_not_broadcast_based_on_file_size_alone(small_broadcasts, tmp_path):
    keys_df = small_broadcasts.range(6_000, numPartitions=1)
    keys_df.write.parquet(f"{tmp_path}/keys")
    lookup_df = small_broadcasts.read.parquet(f"{tmp_path}/keys")
    joined_df = join_lookup(
        small_broadcasts.range(20_000), lookup_df, "id", "left_semi"
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, keys_df)


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Lower the size thresholds so that a few hundred rows trigger repartitioning."""
    for name, value in {
        "SMALL_INPUT_BYTES": 0,
        "ROWS_PER_TASK": 200,
        "_PROBE_EVERY": 1,
    }.items():
        monkeypatch.setattr(dealing, name, value)


def get_repartition_keys(plan: str) -> set[str]:
    """Return the keys of each hash repartition with an explicit partition count."""
    pattern = r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM"
    return set(re.findall(pattern, re.sub(r"#\d+L?", "", plan)))


def test_repartition_scales_with_row_count_and_skips_skewed_or_small_inputs(
    spark, as_if_large
):
    partition_counts = [
        dealing.repartition_for_aggregation(
            spark.range(n), ["id"]
        ).rdd.getNumPartitions()
        for n in (2_000, 8_000)
    ]
    assert partition_counts == [10, 40]
    skewed_df = spark.range(8_000).select(greatest("id", lit(3_000)).alias("id"))
    for df in (skewed_df, spark.range(0), spark.range(100)):
        assert dealing.repartition_for_aggregation(df, ["id"]) is df


def test_large_hourly_report_repartitions_before_aggregation(
    spark, sample, as_if_large
):
    report = hourly_report(Extracts(spark, sample), PILOT.report_month)
    plan = get_executed_plan(report)
    assert (
        get_repartition_keys(plan) == {"prov_id, day"}
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert_same_rows(report.drop("report_month"), run_spec(sample, "hourly_activity"))


def test_diff_revisions_skips_scan_when_month_was_never_restated(spark, tiny, tmp_path):
    table = hourly_catalog_table(spark, "never_restated", str(tmp_path))
    month = PILOT.report_month
    publish_to_catalog(table, tiny, month)
    assert "FileScan" not in get_executed_plan(diff_revisions(table, month.first))


@pytest.mark.parametrize("own, during", [(None, str(MAX_OPEN_FILES)), ("0", "0")])
def test_write_defaults_to_concurrent_writers_and_restores_session_config(
    spark, tmp_path, own, during
):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own:
        session.conf.set(config_key, own)
    task_setting = udf(lambda _: TaskContext.get().getLocalProperty(config_key))("id")
    df = session.range(500, numPartitions=1).withColumn(
        "part", col("id") % (2 * MAX_OPEN_FILES)
    )
    write_partitioned(
        df.withColumn("setting", task_setting), ["part"], f"{tmp_path}/parts"
    )
    expected_df = df.select("id", lit(during).alias("setting"), col("part").cast("int"))
    assert_same_rows(session.read.parquet(f"{tmp_path}/parts"), expected_df)
    assert session.conf.get(config_key, None) == own


def test_copying_extracts_to_store_does_not_shuffle(spark, tiny, tmp_path, early_plans):
    store = ExtractStore(spark, f"{tmp_path}/store")
    store.copy_from(tiny)
    assert len(early_plans) == 11 and "Exchange" not in "".join(early_plans)
    assert_same_rows(
        store.read()["activity_log"], Extracts(spark, tiny)["activity_log"]
    )


@pytest.fixture
def as_if_even(as_if_large, monkeypatch) -> None:
    """Disable the skew check so the messy extracts are repartitioned despite their hot keys."""
    monkeypatch.setattr(dealing, "_HOT_TASKS", float("inf"))


def test_large_audit_repartitions_before_duplicate_check(spark, messy, as_if_even):
    result_df = source_quality_audit(spark, messy)
    assert {"user_id, activity_ts", "prov_id, slot_start"} <= get_repartition_keys(
        get_executed_plan(result_df)
    )
    assert_same_rows(result_df, run_spec(messy, "source_quality_audit"))


def test_large_feed_repartitions_before_comparing_versions(
    spark, sample, as_if_large, early_plans, monkeypatch
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10_000)
    result_df = schedule_change_merge(spark, sample)
    assert (
        get_repartition_keys(early_plans[0]) == {"block"}
        and early_plans[0].count("Exchange") == 1
    )
    assert_same_rows(result_df, run_spec(sample, "schedule_change_merge"))


def test_large_panel_repartitions_before_aggregating_hours(spark, messy, as_if_even):
    tables = Extracts(spark, messy)
    assert "prov_id, day" in get_repartition_keys(
        get_executed_plan(build_panel(tables, PILOT, BASELINE_FACT_BUILDERS))
    )
    assert_same_rows(build_panel(tables, PILOT), run_spec(messy, "provider_week_panel"))


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_large_baseline_also_repartitions_encounters(
    request, messy, as_if_even, session
):
    result_df = baseline_balance(request.getfixturevalue(session), messy)
    assert get_repartition_keys(get_executed_plan(result_df)) == {
        "prov_id, day",
        "encounter_id",
    }
    assert_same_rows(result_df, run_spec(messy, "baseline_balance"))
