"""Weekly tool utilization, computed from the encounter and session streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afterclinic.jobs.utilization_history import UtilizationHistory
from afterclinic.operators.encounters import is_eligible, union_sessions
from afterclinic.sources.extracts import Extracts, Source
from afterclinic.sources.workspace import get_job_dir
from afterclinic.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from afterclinic.study import PILOT, Study


def stream_weekly_utilization(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = PILOT,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the utilization report's weekly counts from two independent streams.

    A session is counted whether it arrives before or after its encounter, regardless of the delay.
    """
    extracts = Extracts(spark, source)
    output = output or get_job_dir(spark, "weekly_utilization", source)
    history = UtilizationHistory(spark, output)
    encounters_stream = extracts.stream("encounters", pace.files_per_batch).filter(
        is_eligible(study)
    )
    sessions_stream = extracts.stream("ambient_sessions", pace.files_per_batch)
    run_stream(
        union_sessions(encounters_stream, sessions_stream), history.merge, output, pace
    )
    return history.weekly.read().drop("first_batch", "last_batch")
