"""Maintenance and audit jobs for the stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.audit import points, tables
from wattloom.maintenance import merges, rewrites
from wattloom.operators.records import union_by_type
from wattloom.operators.verdicts import queue_readings
from wattloom.sensors import (
    GAS,
    GEMS,
    HEAT,
    IAQ,
    READING_KEY,
    SENSORS,
    TIME_COL,
    SensorType,
)
from wattloom.session import run_concurrently, materialize, new_scratch_path
from wattloom.sinks import AppendTable, DailyTable
from wattloom.sources.dataset import Dataset

RETENTION_CUTOFF = datetime(2024, 2, 26, tzinfo=UTC)


def upsert_heat_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert queued heat readings into a copy of the stored table, twice to exercise idempotency, and return it."""
    dataset = Dataset(spark, data_dir)
    table = _copy_partitioned_by_day(dataset, HEAT)
    undated_table = AppendTable(spark, new_scratch_path(spark, "undated"), HEAT.schema)
    incoming_df = materialize(
        queue_readings(dataset.queue_messages(), HEAT).select(
            *HEAT.fields, *merges.NEWEST_FIRST
        ),
        "incoming",
    )
    for _ in range(2):
        merges.upsert_readings(incoming_df, table, undated_table, "queue")
    return table.read()


def backfill_gas_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the gas table from bulk loads, twice to exercise idempotency, and return the new rows."""
    dataset = Dataset(spark, data_dir)
    table = AppendTable(spark, new_scratch_path(spark, "gas"), GAS.schema)
    table.append(dataset.readings(GAS), "stored")
    for commit_id in ("first", "second"):
        merges.backfill_readings(dataset.bulk_batches(), GAS, table, commit_id)
    return table.read("first").union(table.read("second"))


def merge_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated air-quality readings from all four feeds to one table, and return its contents."""
    dataset = Dataset(spark, data_dir)
    merged_df = merges.merge_feeds(
        IAQ,
        dataset.queue_messages(),
        dataset.direct_envelopes(),
        dataset.decoded_envelopes(),
        dataset.bulk_batches(),
    )
    table = DailyTable(
        spark, new_scratch_path(spark, "merged"), merged_df.schema, TIME_COL
    )
    table.replace(merged_df)
    return table.read()


def dedup_gems_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the electricity table without exact duplicates, and return each row with its original copy count."""
    target_table = DailyTable(
        spark, new_scratch_path(spark, "distinct"), GEMS.schema, TIME_COL
    )
    return rewrites.drop_exact_duplicates(
        Dataset(spark, data_dir).readings(GEMS), target_table
    )


def compact_tables_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all stored tables into a few files per daily partition, and summarize the output."""
    stored_dfs = Dataset(spark, data_dir).stored()
    base_path = new_scratch_path(spark, "compact")
    target_tables = {
        sensor: DailyTable(spark, f"{base_path}/{sensor.name}", sensor.schema, TIME_COL)
        for sensor in SENSORS
    }
    run_concurrently(
        spark,
        lambda sensor: rewrites.compact(stored_dfs[sensor], target_tables[sensor]),
        SENSORS,
    )
    return rewrites.summarise_by_day(
        union_by_type(
            {
                sensor: table.read().select(*READING_KEY)
                for sensor, table in target_tables.items()
            }
        )
    )


def retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expired rows in a copy of the air-quality table into hourly summaries, and return the summaries.

    The rollup runs twice to exercise idempotency.
    """
    raw_table = _copy_partitioned_by_day(Dataset(spark, data_dir), IAQ)
    summary_table = DailyTable(
        spark,
        new_scratch_path(spark, "summary"),
        rewrites.HOURLY_SUMMARY_SCHEMA,
        "hour_start",
    )
    for _ in range(2):
        rewrites.roll_up_old_readings(raw_table, summary_table, RETENTION_CUTOFF)
    return summary_table.read()


def reconcile_queue_with_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which queued readings match the stored tables, differ from them or are missing."""
    dataset = Dataset(spark, data_dir)
    return tables.reconcile(dataset.queue_messages(), dataset.stored())


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which a measurement point has conflicting stored rows."""
    return tables.find_conflicting_readings(Dataset(spark, data_dir).stored())


def readings_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all stored tables to long format, with one row per measured value."""
    return tables.unpivot_measures(Dataset(spark, data_dir).stored())


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, range and spread of each stored measure."""
    return tables.profile_measures(Dataset(spark, data_dir).stored())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the points and readings, and estimate distinct counts from the sketches alone."""
    sketches_df = tables.build_daily_sketches(Dataset(spark, data_dir).stored())
    table = DailyTable(
        spark, new_scratch_path(spark, "sketches"), sketches_df.schema, "day"
    )
    table.replace(sketches_df)
    return tables.estimate_distinct_counts(table.read())


def point_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of all measurement points."""
    return points.build_point_catalog(Dataset(spark, data_dir).stored())


def identifier_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement points whose identifier is a spelling variant of a higher-volume point's."""
    return points.find_identifier_variants(Dataset(spark, data_dir).stored())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting gaps (outages) of all measurement points."""
    return points.find_reporting_gaps(Dataset(spark, data_dir).stored())


def detect_stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a sensor repeatedly reported the same value."""
    return points.find_stuck_runs(
        Dataset(spark, data_dir).stored([sensor for sensor in SENSORS if sensor.signal])
    )


def detect_counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings at which a cumulative counter decreased."""
    return points.find_counter_resets(
        Dataset(spark, data_dir).stored(
            [sensor for sensor in SENSORS if sensor.counters]
        )
    )


def _copy_partitioned_by_day(dataset: Dataset, sensor: SensorType) -> DailyTable:
    table = DailyTable(
        dataset.spark,
        new_scratch_path(dataset.spark, sensor.name),
        sensor.schema,
        TIME_COL,
    )
    table.replace(dataset.readings(sensor))
    return table
