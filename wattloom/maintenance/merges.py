"""Upsert, backfill and merge new readings into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, first, lit, struct

from wattloom.operators.envelopes import might_have_tag
from wattloom.operators.records import explode_readings, select_sensor_readings
from wattloom.operators.skew import first_per_key, filter_to_matching_days
from wattloom.operators.verdicts import (
    validate_bulk_batches,
    validate_decoded_envelopes,
    validate_direct_envelopes,
    queue_readings,
)
from wattloom.sensors import READING_KEY, TIME_COL, SensorType
from wattloom.session import cached, materialize_with_count
from wattloom.sinks import AppendTable, DailyTable, Destination

# When queued readings share a key, the most recently sent one is a correction and takes precedence.
NEWEST_FIRST = ("sent_at", "receipt_id", "position")


def upsert_readings(
    readings: DataFrame, table: DailyTable, undated_table: AppendTable, commit_id: str
) -> int:
    """Upsert the latest queued reading for each (point, time) key into ``table``.

    Readings with a null timestamp have no key and are appended to ``undated_table``, once per ``commit_id``.
    Only daily partitions with actual changes are rewritten. Returns the number of changed keys.
    """
    key_cols = list(READING_KEY)
    columns = table.schema.names
    with cached(readings.select(*columns, *NEWEST_FIRST)) as incoming:
        undated_table.append(incoming.filter(col(TIME_COL).isNull()), commit_id)
        dated = incoming.filter(col(TIME_COL).isNotNull())
        latest = first_per_key(
            dated, key_cols, [desc(name) for name in NEWEST_FIRST]
        ).select(columns)
        existing_by_key = table.read(table.parts_of(dated)).groupBy(*key_cols)
        unique_existing = existing_by_key.agg(
            count("*").alias("copies"), first(struct(*columns)).alias("row")
        ).filter("copies = 1")
        joined = latest.join(unique_existing, key_cols, "left")
        changes, n_changed = materialize_with_count(
            joined.filter(~struct(*columns).eqNullSafe(col("row"))).select(columns),
            "changes",
        )
    if n_changed:
        table.upsert(changes, key_cols)
    return n_changed


def backfill_readings(
    batches: DataFrame,
    sensor: SensorType,
    table: Destination,
    commit_id: str | None = None,
) -> int:
    """Append readings from bulk ``batches`` whose (point, time) key is missing from ``table``; return the row count.

    Readings with the same key are deduplicated, keeping the one loaded first.
    """
    key_cols = list(READING_KEY)
    validated = validate_bulk_batches(batches.filter(col("sensor_type") == sensor.name))
    dated = select_sensor_readings(explode_readings(validated), sensor).filter(
        col(TIME_COL).isNotNull()
    )
    with cached(
        first_per_key(dated, key_cols, ["batch_id", "position"]).select(*sensor.fields)
    ) as incoming:
        existing_keys = filter_to_matching_days(
            table.read().select(key_cols), incoming
        ).distinct()
        return table.append(
            incoming.join(existing_keys, key_cols, "left_anti"), commit_id
        )


def merge_feeds(
    sensor: SensorType,
    queue: DataFrame,
    direct: DataFrame,
    decoded: DataFrame,
    bulk: DataFrame,
) -> DataFrame:
    """Return one sensor type's distinct readings from all four feeds, with an occurrence count per feed.

    Each feed is validated with its own rules.
    """
    matches_sensor = col("sensor_type") == sensor.name
    validated_feeds = {
        "direct": validate_direct_envelopes(
            direct.filter(might_have_tag(col("body"), sensor)), [sensor]
        ),
        "decoded": validate_decoded_envelopes(decoded.filter(matches_sensor), [sensor]),
        "bulk": validate_bulk_batches(bulk.filter(matches_sensor)),
    }
    readings = queue_readings(queue, sensor).select(
        *sensor.fields, lit("queue").alias("feed")
    )
    for feed, validated in validated_feeds.items():
        readings = readings.union(
            select_sensor_readings(explode_readings(validated), sensor).select(
                *sensor.fields, lit(feed)
            )
        )
    counts = (
        count_if(col("feed") == feed).alias(f"from_{feed}")
        for feed in ("queue", *validated_feeds)
    )
    return readings.groupBy(*sensor.fields).agg(*counts)
