"""Tests for table output paths and the shared checkpoint directory."""

from __future__ import annotations
from datetime import date
from itertools import count
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from afterclinic.sources.workspace import (
    OUTPUT_ROOT,
    get_job_dir,
    get_shared_dir,
    get_result_dir,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def amounts(spark):
    def create_df(*rows: tuple[date | None, int]):
        days, values = zip(*rows)
        return spark.createDataFrame(
            pa.table({"day": pa.array(days, pa.date32()), "n": values})
        )

    return create_df


def sum_by_day(df):
    return df.groupBy("day").agg(F.sum("n").alias("n"))


def create_january_df(spark, num_partitions: int, value: int):
    df = spark.range(num_partitions, numPartitions=num_partitions)
    return df.select(lit(JANUARY).alias("day"), lit(value).cast("long").alias("n"))


def test_output_dirs_use_warehouse_or_configured_root(spark, tmp_path):
    assert get_result_dir(spark, "t", "in").startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    assert get_job_dir(spark, "t", "in") != get_job_dir(spark, "t", "in")
    session = spark.newSession()
    session.conf.set(OUTPUT_ROOT, str(tmp_path))
    assert get_job_dir(session, "t", "in") == get_result_dir(session, "t", "in")
    assert get_job_dir(session, "t", "in").startswith(f"{tmp_path}/t-")


def mock_session(
    master: str, configured_dir: str | None, current_dir: str | None = None
) -> Mock:
    """Return a mock SparkSession with the given configured and current checkpoint directories."""
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = current_dir
    return session


@pytest.mark.parametrize("in_use", [None, "file:/scratch/1f2e"])
def test_shared_dir_uses_configured_checkpoint_dir(in_use):
    session = mock_session("yarn", "hdfs:///shared", in_use)
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_dir_reuses_existing_checkpoint_subdirectory():
    session = mock_session("yarn", "hdfs:///shared/", "hdfs://names:8020/shared/1f2e")
    assert get_shared_dir(session) == "hdfs://names:8020/shared/1f2e"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session("yarn", None))
