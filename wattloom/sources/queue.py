"""Streaming sources for queue messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    shiftleft,
)
from pyspark.sql.types import StructType

from wattloom.folders import Folder
from wattloom.sources.schemas import QUEUE_MESSAGES

BYTES_PER_BATCH = 4 << 30
# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def stream_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType = QUEUE_MESSAGES,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream the message files in ``path``, recursively if ``nested``. Each file is read once, oldest first.

    A micro-batch contains whole files totalling at most ``bytes_per_batch`` (4 GiB by default); a larger file gets
    its own batch. This bounds the data a consumer stages, regardless of the backlog. The limit applies to size on
    disk, so allow for compression. Pass ``files_per_batch`` instead to limit by file count.

    A malformed line in a JSON Lines file yields a null body and is quarantined like any
    other invalid message.
    """
    if files_per_batch is not None and bytes_per_batch is not None:
        raise ValueError("a batch is bounded by files or by bytes, not by both")
    if files_per_batch is None:
        limit_option = "maxBytesPerTrigger"
        limit = BYTES_PER_BATCH if bytes_per_batch is None else bytes_per_batch
    else:
        limit_option = "maxFilesPerTrigger"
        limit = files_per_batch
    if limit < 1:
        raise ValueError(f"a batch cannot be bounded by {limit}")
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    options = {
        limit_option: limit,
        "maxFileAge": _MAX_FILE_AGE,
        "recursiveFileLookup": nested,
    }
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows with Spark's Kafka source schema to queue messages.

    The record key is used as the message ID, falling back to ``topic:partition:offset`` if it is null.
    """
    fallback_id = concat_ws(":", "topic", "partition", "offset")
    return kafka_df.select(
        (shiftleft(col("offset"), 16) + col("partition")).alias("receipt_id"),
        coalesce(col("key").cast("string"), fallback_id).alias("message_id"),
        lit(None).cast("long").alias("poll_id"),
        col("timestamp").alias("sent_at"),
        current_timestamp().alias("received_at"),
        col("value").cast("string").alias("body"),
    )
