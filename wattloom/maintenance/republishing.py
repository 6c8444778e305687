"""Convert stored readings back into queue messages so that regular ingestion can rebuild the tables elsewhere."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    rtrim,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from wattloom.functions.columns import switch
from wattloom.functions.times import floor_div
from wattloom.operators.ranks import RANK, ROWS_PER_TASK, apply_with_rank
from wattloom.operators.records import union_by_type
from wattloom.sensors import BUILDING_COL, POINT_KEY, READING_KEY, TIME_COL, SensorType
from wattloom.sinks import FileTable, new_commit_id
from wattloom.sinks.paths import WRITE_OPTIONS

_SENDER_KEYS = ("sensor_type", BUILDING_COL)


def to_queue_messages(
    tables: Mapping[SensorType, DataFrame],
    records_per_message: int = 500,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Batch the stored rows into queue messages, with one record per row, including duplicates.

    The rows of each ``sensor_type`` and ``building_id`` are sorted by time, nulls first, and split into batches
    of ``records_per_message``; the last may be smaller. Each message has a zero-based ``part`` number, a ``records``
    count, the time range ``first_at`` to ``last_at``, and a JSON ``body``. Ingesting the bodies reproduces the same
    identifiers, measures and microsecond timestamps. Large buildings are distributed across tasks.
    """
    if records_per_message < 1:
        raise ValueError("a message has at least one record")
    packed_tables = {
        sensor: df.select(*READING_KEY, array(*sensor.measures).alias("measures"))
        for sensor, df in tables.items()
    }
    record = struct(RANK, _record_to_json(tables).alias("text"))
    records_json = array_join(sort_array(collect_list(record))["text"], ",")

    def build_messages(ranked_df: DataFrame) -> DataFrame:
        return ranked_df.groupBy(
            *_SENDER_KEYS, floor_div(col(RANK), records_per_message).alias("part")
        ).agg(
            count("*").alias("records"),
            F.min(TIME_COL).alias("first_at"),
            F.max(TIME_COL).alias("last_at"),
            concat(
                _unclosed_json_object(*_SENDER_KEYS),
                lit(',"data":['),
                records_json,
                lit("]}"),
            ).alias("body"),
        )

    return apply_with_rank(
        union_by_type(packed_tables),
        _SENDER_KEYS,
        [TIME_COL, POINT_KEY[1], "measures"],
        build_messages,
        rows_per_task,
    )


def publish_messages(
    messages: DataFrame,
    path: str,
    file_format: str = "parquet",
    export_id: str | None = None,
) -> FileTable:
    """Write the output of ``to_queue_messages`` as queue deliveries to a dedicated landing table and return it.

    Extra columns are preserved; consumers ignore them. Files appear atomically, so a consumer may already be running.
    The write is idempotent per ``export_id``, even after the files have been consumed and archived.
    """
    export_id = export_id or new_commit_id()
    now = current_timestamp()
    message_id = sha2(
        to_json(struct(lit(export_id).alias("export"), *_SENDER_KEYS, "part")), 256
    )
    # Mix in a hash of the export ID so that each export gets its own range of receipt IDs.
    receipt_id = monotonically_increasing_id().bitwiseXOR(
        shiftrightunsigned(xxhash64(lit(export_id)), 1)
    )
    deliveries_df = messages.withColumn("receipt_id", receipt_id).withColumns(
        {
            "message_id": message_id,
            "poll_id": col("receipt_id"),
            "sent_at": now,
            "received_at": now,
        }
    )
    landing_table = FileTable(
        messages.sparkSession, path, deliveries_df.schema, file_format
    )
    landing_table.append(deliveries_df, export_id)
    return landing_table


def _record_to_json(sensors: Collection[SensorType]) -> Column:
    """Serialise a row as a JSON object. Built manually because Spark's writer quotes NaN and infinities as strings."""

    def serialise_measures(sensor: SensorType) -> Column:
        json_values = (
            coalesce(col("measures")[index].cast("string"), lit("null"))
            for index in range(len(sensor.measures))
        )
        json_keys = (lit(f",{json.dumps(name)}:") for name in sensor.measures)
        return concat(*map(concat, json_keys, json_values))

    null_time_prefix = concat(
        _unclosed_json_object(*POINT_KEY), lit(f',"{TIME_COL}":""')
    )
    prefix = when(col(TIME_COL).isNull(), null_time_prefix).otherwise(
        _unclosed_json_object(*READING_KEY)
    )
    measures_json = switch(
        col("sensor_type"),
        {sensor.name: serialise_measures(sensor) for sensor in sensors},
    )
    return concat(prefix, measures_json, lit("}"))


def _unclosed_json_object(*columns: str) -> Column:
    """Serialise string or timestamp columns as a JSON object without the closing brace."""
    return rtrim(to_json(struct(*columns), WRITE_OPTIONS["json"]), lit("}"))
