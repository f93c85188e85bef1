"""Where jobs keep their working data, in `spark.checkpoint.dir`, and by default their results."""

from __future__ import annotations

import tempfile
import uuid
from posixpath import dirname
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT = "spark.afterclinic.output.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on durable storage shared by all executors.

    If none is configured, fall back to a temporary directory, but only in local mode.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark keeps each application's checkpoints in a subdirectory of the configured one.
        if current_dir is None or not dirname(current_dir).endswith(
            urlparse(configured_dir).path.strip("./")
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="afterclinic-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def get_result_dir(spark: SparkSession, name: str, source: object) -> str:
    """Return a deterministic result path, so reruns on the same source overwrite the result.

    The path is stable across applications. It is under `OUTPUT_ROOT` if the session sets it, and
    under the Spark warehouse directory otherwise.
    """
    root = spark.conf.get(OUTPUT_ROOT, None)
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/afterclinic"
    return f"{root}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, str(source)).hex}"


def get_job_dir(spark: SparkSession, name: str, source: object) -> str:
    """Return the default directory for a job's tables and progress.

    If `OUTPUT_ROOT` is set, later applications resume from it. Otherwise each run starts over.
    """
    if spark.conf.get(OUTPUT_ROOT, None):
        return get_result_dir(spark, name, source)
    return new_scratch_path(spark, name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so later joins are planned with accurate size stats."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
