"""Test catalog publishing: read consistency during writes, after failures and after reverts."""

from __future__ import annotations

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date
from itertools import count, pairwise, product
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, explode, lit, posexplode, raise_error

from afterclinic.cli import main
from afterclinic.jobs.hourly_catalog import (
    hourly_activity_catalog,
    hourly_activity_revisions,
    hourly_catalog_table,
    publish_to_catalog,
    refresh_catalog,
    diff_revisions,
)
from afterclinic.plans.reports.hourly import REPORT_KEY
from afterclinic.sources.catalog_table import CatalogTable
from afterclinic.study import PILOT, Period
from tests.compare import assert_same_rows, run_spec

JANUARY, FEBRUARY, MARCH, JUNE, JULY = (
    date(2024, month, 1) for month in (1, 2, 3, 6, 7)
)


def create_amounts_df(spark, amount: int, *days: date | None, files: int = 1):
    """Return a DataFrame with `files` partitions, each with one row of `amount` per day."""
    day_col = explode(array(*[lit(day).cast("date") for day in days])).alias("day")
    return spark.range(files, numPartitions=files).select(
        day_col, lit(amount).alias("n")
    )


def sum_by_day(df) -> dict[date, int]:
    return dict(df.groupBy("day").sum("n").collect())


@contextmanager
def stopped_at_partition(number: int):
    """Simulate a failure just before the `number`-th partition is committed to the catalog."""
    original_commit = CatalogTable._point
    call_counter = count(1)

    def commit_or_fail(*args, **kwargs) -> None:
        if next(call_counter) == number:
            raise OSError("simulated stop")
        original_commit(*args, **kwargs)

    with patch.object(CatalogTable, "_point", commit_or_fail), pytest.raises(
        OSError, match="simulated"
    ):
        yield


@pytest.fixture
def name() -> str:
    return f"default.table_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, tmp_path, name) -> CatalogTable:
    table = CatalogTable(spark, name, str(tmp_path / "the team's table"), "day")
    table.replace(create_amounts_df(spark, 1, JANUARY, FEBRUARY), [JANUARY, FEBRUARY])
    return CatalogTable(spark, name, table.path, "day")


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.replace(
        create_amounts_df(spark, 5, JANUARY, FEBRUARY, MARCH, None), [FEBRUARY]
    )
    assert sum_by_day(table.read()) == {JANUARY: 1, FEBRUARY: 5}


def test_partition_without_input_rows_is_published_as_empty(spark, table):
    table.replace(create_amounts_df(spark, 5, FEBRUARY), [JANUARY, MARCH])
    assert sum_by_day(table.read()) == {FEBRUARY: 1} and table.parts == [
        JANUARY,
        FEBRUARY,
        MARCH,
    ]


def test_other_session_sees_each_partition_replaced_atomically(spark, table, name):
    reader_session = spark.newSession()
    original_sql = spark.sql
    snapshots = []

    def sql_spy(statement: str):
        result = original_sql(statement)
        if (totals := sum_by_day(reader_session.table(name))) not in snapshots:
            snapshots.append(totals)
        return result

    with patch.object(spark, "sql", sql_spy):
        table.replace(
            create_amounts_df(spark, 2, JANUARY, FEBRUARY, files=10),
            [JANUARY, FEBRUARY],
        )
    assert [(totals[JANUARY], totals[FEBRUARY]) for totals in snapshots] == [
        (1, 1),
        (20, 1),
        (20, 20),
    ]


def test_in_flight_query_keeps_reading_old_snapshot(spark, table, name):
    table.replace(create_amounts_df(spark, 2, JANUARY, files=20), [JANUARY])
    row_iterator = (
        spark.newSession().table(name).filter(col("day") == JANUARY).toLocalIterator()
    )
    first_row = next(row_iterator)
    table.replace(create_amounts_df(spark, 3, JANUARY), [JANUARY])
    assert [row.n for row in (first_row, *row_iterator)] == [2] * 20


def test_replace_jvm_call_count_is_independent_of_file_count(spark, table):
    client = spark.sparkContext._gateway._gateway_client

    def count_jvm_calls(files: int) -> Counter:
        df = create_amounts_df(spark, 2, JANUARY, files=files)
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            table.replace(df, [JANUARY])
        assert len(table.read().inputFiles()) == files + 1
        # Py4J sends each Java method call as the lines "c", the object ID and the method name.
        commands = [call.args[0].split("\n") for call in send_spy.call_args_list]
        return Counter(lines[2] for lines in commands if lines[0] == "c")

    single_file_calls = count_jvm_calls(1)
    multi_file_calls = count_jvm_calls(100)
    assert single_file_calls == multi_file_calls and not multi_file_calls["rename"]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = create_amounts_df(spark, 1, JANUARY).withColumn(
        "n", raise_error("unfit").cast("int")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, [JANUARY])
    assert sum_by_day(table.read()) == {JANUARY: 1, FEBRUARY: 1}


def test_revert_skips_uncommitted_versions(spark, table):
    initial_version = table.edition(JANUARY)
    table.replace(create_amounts_df(spark, 2, JANUARY, FEBRUARY), [JANUARY, FEBRUARY])
    with stopped_at_partition(1):
        table.replace(create_amounts_df(spark, 3, JANUARY), [JANUARY])
    table.replace(create_amounts_df(spark, 4, JANUARY), [JANUARY])
    table.revert(JANUARY)
    assert sum_by_day(table.read()) == {JANUARY: 2, FEBRUARY: 2}
    assert table.revert(JANUARY) == initial_version and sum_by_day(table.read()) == {
        JANUARY: 1,
        FEBRUARY: 2,
    }
    with pytest.raises(ValueError, match="no earlier edition"):
        table.revert(JANUARY)
    with pytest.raises(ValueError, match="has not been published"):
        table.revert(MARCH)


def test_version_history_and_metadata_stay_consistent_after_failures_and_reverts(
    spark, table
):
    def replace_january(amount: int, *days: date) -> None:
        table.replace(
            create_amounts_df(spark, amount, *days, files=2),
            [JANUARY],
            {JANUARY: {"n": amount}},
        )

    replace_january(2, JANUARY)
    with stopped_at_partition(1):
        replace_january(3, JANUARY)
    assert table.records([JANUARY, FEBRUARY, MARCH]) == {
        JANUARY: {"n": 2},
        FEBRUARY: None,
    }
    table.revert(JANUARY)
    assert table.records([JANUARY]) == {JANUARY: None}
    replace_january(4, MARCH)
    replace_january(5, JANUARY)
    history = [(version.number, version.record) for version in table.editions(JANUARY)]
    assert history == [(1, None), (2, {"n": 4}), (3, {"n": 5})]
    rows = sorted(map(tuple, table.read_editions(JANUARY).collect()))
    assert rows == [(1, JANUARY, 1), (5, JANUARY, 3), (5, JANUARY, 3)]


def test_diff_revisions_returns_changes_between_consecutive_versions(
    spark, tmp_path, name
):
    table = hourly_catalog_table(spark, name, str(tmp_path))
    # One report row per combination of absent, 0 and 1 across three versions.
    histories = list(product([None, 0, 1], repeat=3))
    key_cols = {column: col("pos") for column in REPORT_KEY} | {
        "report_month": lit(JUNE)
    }
    for version, values in enumerate(zip(*histories), start=1):
        df = (
            spark.range(1)
            .select(posexplode(lit(list(values))))
            .dropna()
            .withColumns(key_cols)
        )
        table.replace(
            df.drop("pos").withColumnRenamed("col", "activity_minutes"), [JUNE]
        )
        assert diff_revisions(table, JUNE).isEmpty() == (version == 1)
    expected = [
        (
            row_id,
            version,
            "insert" if old is None else "delete" if new is None else "update",
            old,
            new,
        )
        for row_id, history in enumerate(histories)
        for version, (old, new) in enumerate(pairwise(history), start=2)
        if old != new
    ]
    changes_df = diff_revisions(table, JUNE)
    plan = changes_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    columns = "activity_id", "edition", "change_kind", "old_minutes", "new_minutes"
    assert sorted(map(tuple, changes_df.select(*columns).collect())) == expected


def test_refresh_restates_month_only_for_new_loads(spark, tiny, tmp_path, name, capsys):
    table = hourly_catalog_table(spark, name, str(tmp_path))
    target_args = ["2024-06", "--table", name, "--output", str(tmp_path)]

    def refresh(loaded_through: date | None = None) -> str:
        return refresh_catalog(
            table, tiny, Period.of_months(JUNE), loaded_through=loaded_through
        )[JUNE]

    assert [refresh(JULY), refresh(JULY)] == ["published", "unchanged"]
    with stopped_at_partition(1):
        refresh()
    assert [refresh(), refresh(), refresh(JULY)] == [
        "restated",
        "unchanged",
        "log_incomplete",
    ]
    table.revert(JUNE)
    assert refresh(JULY) == "unchanged"
    assert (
        main(["refresh", *target_args, "--source", tiny])
        == main(["revisions", *target_args])
        == 0
    )

    expected = run_spec(tiny, "hourly_activity_late_merge")
    assert_same_rows(
        diff_revisions(table, JUNE).drop("report_month", "edition"), expected
    )
    change_counts = Counter(expected["change_kind"].to_pylist())
    stdout = capsys.readouterr().out
    assert stdout.startswith("2024-06: restated\n1  ")
    assert stdout.endswith(
        f"insert {change_counts['insert']}  update {change_counts['update']}\n"
    )


def test_rejects_mismatched_location_partition_column_or_schema(
    spark, tmp_path, table, name
):
    for path, column in ((str(tmp_path), "day"), (table.path, "week")):
        with pytest.raises(ValueError, match="is not a table at"):
            CatalogTable(spark, name, path, column)
    with pytest.raises(ValueError, match="columns and types"):
        table.replace(
            create_amounts_df(spark, 1, JANUARY).withColumn("n", lit("one")), [JANUARY]
        )


def test_interrupted_backfill_resumes_with_unpublished_months(
    spark, tiny, tmp_path, name
):
    table = hourly_catalog_table(spark, name, str(tmp_path))
    period = PILOT.observed.whole_months
    with stopped_at_partition(3):
        publish_to_catalog(table, tiny, period)
    assert publish_to_catalog(table, tiny, period) == list(period.months)[2:]
    assert publish_to_catalog(table, tiny, Period.of_months(MARCH), restate=True) == [
        MARCH
    ]
    report_df = hourly_activity_catalog(spark, tiny, output=str(tmp_path), name=name)
    assert_same_rows(report_df, run_spec(tiny, "hourly_activity_catalog"))
    assert hourly_activity_revisions(
        spark, tiny, output=str(tmp_path), name=name
    ).isEmpty()
    assert [len(table.editions(month)) for month in period.months] == [1, 1, 2, 1, 1, 1]


def test_cli_reverts_bad_restatement(spark, tiny, empty, tmp_path, name):
    target_args = ["2024-02", "--table", name, "--output", str(tmp_path)]
    assert main(["publish", *target_args, "--source", tiny]) == 0
    published_count = spark.table(name).count()
    assert main(["publish", *target_args, "--source", empty, "--restate"]) == 0
    assert spark.table(name).isEmpty()
    assert (
        main(["revert", *target_args]) == 0
        and spark.table(name).count() == published_count > 0
    )
    assert main(["revert", *target_args]) == 1
