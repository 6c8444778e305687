"""Start streaming queries that write each micro-batch under a stable commit ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattloom.folders import Folder
from wattloom.sinks import new_commit_id


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, commit_id)`` for each micro-batch.

    The query runs every ``trigger_interval`` or, if none is given, processes the available input and stops.
    When Spark retries an interrupted batch, it gets the same commit ID. Batch IDs restart with each
    new checkpoint, so the commit ID also identifies the checkpoint.
    """
    stream_id_dir = Folder(stream.sparkSession, f"{checkpoint}/stream-id")
    if not stream_id_dir.names():
        (stream_id_dir / new_commit_id()).create()
    stream_id = stream_id_dir.names()[0]

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{stream_id}-{batch_id:010d}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()


def parse_batch_id(commit_id: str) -> int:
    """Extract Spark's zero-based batch ID from a commit ID generated by ``start``."""
    return int(commit_id.rpartition("-")[2])
