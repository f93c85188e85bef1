"""Shared pytest fixtures for Spark sessions and test extracts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from afterclinic.plans.pilot.panel import provider_week_panel
from afterclinic.session import local_session
from tests.extracts import write_extracts
from tests.messy import generate_messy_rows


def _sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = local_session(
        cores=8, settings={"spark.sql.warehouse.dir": warehouse_dir}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session with no auto broadcast joins or partition coalescing, in a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("messy"), **generate_messy_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def panel_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str], str]:
    """Provide a function that returns a source's panel directory, building the panel on first use."""

    @cache
    def get_panel_dir(source: str) -> str:
        panel_dir = str(tmp_path_factory.mktemp("panel"))
        provider_week_panel(spark, source, output=panel_dir)
        return panel_dir

    return get_panel_dir
