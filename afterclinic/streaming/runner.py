"""Runner for streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Spark's micro-batch IDs start at 0, so this sentinel precedes every real batch.
EMPTY_BATCH_ID = -1


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch, to process a backlog incrementally.
        interval: How often to poll for new files, such as "10 minutes". If unset, the stream
            stops after processing all available files.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP_TRIGGER = Pace()


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger: Pace = CATCH_UP_TRIGGER,
) -> None:
    """Call `process_batch` on each micro-batch of data added since the last run on `output`.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. If there is no
    new data, `process_batch` gets an empty batch, so its tables exist before the first file arrives.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/_stream")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any(progress.numInputRows for progress in query.recentProgress):
        empty_df = stream.sparkSession.read.schema(stream.schema).parquet()
        process_batch(empty_df, EMPTY_BATCH_ID)
