"""Destination tables and the ledger for a feed, and the commit that writes to both."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattloom.functions.columns import switch
from wattloom.operators.records import (
    explode_readings,
    is_known_type,
    select_sensor_readings,
    to_wide_readings,
)
from wattloom.operators.verdicts import error_class, reject_unrouted
from wattloom.sensors import SENSORS, SensorType
from wattloom.session import run_concurrently, written, written_as_table
from wattloom.sinks import (
    AppendTable,
    CatalogTable,
    Destination,
    FileTable,
    new_commit_id,
    no_rows,
)
from wattloom.sinks.commits import get_write_failure_reason

log = logging.getLogger(__name__)

ACKED, HELD = "acked", "held"
# Reasons for holding a valid row because its destination table cannot be written.
SINK_REASONS = ("sink_analysis", "sink_failure", "sink_paused")
# Flags validated rows that the ledger already lists as held. These get a new ledger entry only if they are written.
ALREADY_HELD = "_already_held"
# Snapshot partition column: the 1-based index of an accepted row's sensor type, or 0 for any other row.
_PART_COLUMN = "_part"
# Raw payload columns of the feeds. The ledger retains them for held rows only.
_PAYLOAD_COLUMNS = ("body", "data", "records")
OUTCOME_SCHEMA = (
    StructType()
    .add("commit_id", StringType())
    .add("sensor_type", StringType())
    .add("building_id", StringType())
    .add("status", StringType())
    .add("reason", StringType())
    .add("error_class", StringType())
    .add("table_name", StringType())
    .add("record_count", LongType())
    .add("row_count", LongType())
)


def ledger_schema(feed_schema: StructType) -> StructType:
    """Return the ledger schema for a feed: the feed's columns followed by the outcome columns."""
    return StructType(
        [
            *(
                column
                for column in feed_schema
                if column.name not in OUTCOME_SCHEMA.names
            ),
            *OUTCOME_SCHEMA,
        ]
    )


def get_feed_columns(schema: StructType) -> list[str]:
    """Return the columns of a ledger schema that come from the source feed."""
    return [name for name in schema.names if name not in OUTCOME_SCHEMA.names]


@dataclass(frozen=True)
class Receipt:
    """Commit summary: rows written per sensor type, input rows held per reason, and the types whose write failed."""

    commit_id: str
    rows_written: dict[str, int] = field(default_factory=dict)
    held: dict[str, int] = field(default_factory=dict)
    failed_tables: tuple[str, ...] = ()


@dataclass(frozen=True)
class Warehouse:
    """The destination tables and ledger that a feed is written to.

    ``destinations`` maps sensor type names to tables; a type in ``sensors`` with no table is unrouted.
    The ``ledger`` records one row per input row and attempt: 'acked' once its readings are written,
    otherwise 'held' with the reason and payload. Timestamps without an offset are parsed in ``zone``.
    Replays and rollbacks require a Parquet ledger.
    """

    destinations: Mapping[str, Destination]
    ledger: AppendTable | CatalogTable
    sensors: Sequence[SensorType] = SENSORS
    zone: str = "Z"

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        feed_schema: StructType,
        sensors: Sequence[SensorType] = SENSORS,
        routes: Mapping[str, str] | None = None,
        provenance_fields: Sequence[StructField] = (),
        ledger_name: str = "ledger",
    ) -> Warehouse:
        """Create a warehouse with Parquet tables at ``<root>/<type>`` and a ledger at ``<root>/<ledger_name>``.

        If ``routes`` is given, only the types it lists get a table, reported under the mapped name.
        ``provenance_fields`` lists the feed columns, or ``position``, to store with each reading.
        """
        table_names = (
            {sensor.name: sensor.name for sensor in sensors}
            if routes is None
            else routes
        )
        destinations = {
            sensor.name: AppendTable(
                spark,
                f"{root}/{sensor.name}",
                StructType([*provenance_fields, *sensor.schema]),
                table_names[sensor.name],
            )
            for sensor in sensors
            if table_names.get(sensor.name)
        }
        return cls(
            destinations,
            AppendTable(spark, f"{root}/{ledger_name}", ledger_schema(feed_schema)),
            tuple(sensors),
        )

    def commit(self, validated_df: DataFrame, commit_id: str | None = None) -> Receipt:
        """Append the accepted rows to their destination tables, then acknowledge them in the ledger.

        Each sensor type is written in one atomic append; types with no readings are skipped. If an
        append fails, only that table's rows are held. Commits are idempotent: retrying with the same
        id, for example after a crash, completes the missing writes without creating duplicates.

        Validation is evaluated once and staged under ``spark.checkpoint.dir`` until the commit ends. With a
        catalog ledger, rows are staged in a table next to the ledger instead, so no directory is required.
        """
        with self.snapshot(
            validated_df, in_catalog=isinstance(self.ledger, CatalogTable)
        ) as snapshot_df:
            return self.commit_snapshot(snapshot_df, commit_id)

    def snapshot(
        self, validated_df: DataFrame, in_catalog: bool = False
    ) -> AbstractContextManager[DataFrame]:
        """Stage validated rows for a ``with`` block, partitioned by type so each append reads only its partition."""
        type_index = array_position(
            array(*(lit(sensor.name) for sensor in self.sensors)), col("sensor_type")
        )
        df = validated_df.withColumn(
            _PART_COLUMN, coalesce(when(col("reason").isNull(), type_index), lit(0))
        )
        if in_catalog:
            return written_as_table(
                df, self.ledger.name, _PART_COLUMN, len(self.sensors) + 1
            )
        return written(df, "verdicts", _PART_COLUMN, len(self.sensors) + 1)

    def commit_snapshot(
        self, validated_df: DataFrame, commit_id: str | None = None
    ) -> Receipt:
        """Like ``commit``, but without staging. The input must be deterministic and cheap to read repeatedly."""
        commit_id, batch_df = commit_id or new_commit_id(), reject_unrouted(
            validated_df, self.destinations
        )
        accepted_type = when(
            col("reason").isNull() & (col("record_count") > 0), col("sensor_type")
        )
        counts = (
            batch_df.groupBy(accepted_type, "reason")
            .agg(count_if(_is_new(batch_df)), F.sum("record_count"))
            .collect()
        )
        pending_counts = {
            name: (num_rows, num_records)
            for name, _, num_rows, num_records in counts
            if name
        }
        held_counts = {
            reason: num_rows for _, reason, num_rows, _ in counts if reason and num_rows
        }
        # Check only after the collect: a stateful stream must execute its batch even if nothing is left to write.
        if self.ledger.has_commit(commit_id):
            return Receipt(commit_id)

        readings_df = explode_readings(batch_df, self.zone) if pending_counts else None
        pending_sensors = [
            sensor for sensor in self.sensors if sensor.name in pending_counts
        ]
        errors = run_concurrently(
            batch_df.sparkSession,
            lambda sensor: self._append(readings_df, sensor, commit_id),
            pending_sensors,
        )
        failures = {
            sensor.name: error
            for sensor, error in zip(pending_sensors, errors)
            if error
        }
        self.ledger.append(
            self._outcomes(batch_df, accepted_type, failures, commit_id), commit_id
        )

        for name, reason in failures.items():
            if pending_counts[name][0]:
                held_counts[reason] = (
                    held_counts.get(reason, 0) + pending_counts[name][0]
                )
        rows_written = {
            name: pending_counts[name][1]
            for name in sorted(pending_counts)
            if name not in failures
        }
        log.info("commit %s wrote %s and held %s", commit_id, rows_written, held_counts)
        return Receipt(commit_id, rows_written, held_counts, tuple(failures))

    def receipt(self, commit_id: str) -> Receipt:
        """Reconstruct the summary of an earlier commit from what the ledger recorded."""
        reason_col = col("reason")
        valid_type = when(
            reason_col.isNull() | reason_col.isin(*SINK_REASONS), col("sensor_type")
        )
        counts = (
            self.ledger.read(commit_id)
            .groupBy(valid_type, reason_col)
            .agg(count("*"), F.sum("row_count"))
            .collect()
        )
        held_counts: Counter[str] = Counter()
        for _, reason, num_rows, _ in counts:
            held_counts.update({reason: num_rows} if reason else {})
        failed_types = {
            name
            for name, reason, _, _ in counts
            if reason in SINK_REASONS and reason != "sink_paused"
        }
        rows_written = dict(
            sorted(
                (name, num_records) for name, _, _, num_records in counts if num_records
            )
        )
        return Receipt(
            commit_id,
            rows_written,
            dict(held_counts),
            tuple(
                sensor.name for sensor in self.sensors if sensor.name in failed_types
            ),
        )

    def withdraw(self, commit_id: str) -> list[str]:
        """Roll back a commit to file-based tables and return the sensor types that had rows removed.

        The commit need not be the latest, and identical rows from other commits are preserved.
        Retrying is a no-op, or completes a rollback that was interrupted.
        """
        if not all(
            isinstance(table, (AppendTable, FileTable))
            for table in (self.ledger, *self.destinations.values())
        ):
            raise TypeError(
                "a commit to catalog or connector tables cannot be withdrawn"
            )
        self.ledger.withdraw(commit_id)
        return [
            name
            for name, table in self.destinations.items()
            if table.withdraw(commit_id)
        ]

    def readings(self, commit_id: str | None = None) -> DataFrame:
        """Return all readings, or those of one commit, in wide format: ``sensor_type`` and one column per measure."""

        def read_destination(sensor: SensorType) -> DataFrame:
            table = self.destinations.get(sensor.name)
            return (
                table.read(commit_id)
                if table
                else no_rows(self.ledger.spark, sensor.schema)
            )

        return to_wide_readings(
            {sensor: read_destination(sensor) for sensor in self.sensors}
        )

    def balance(self) -> DataFrame:
        """Reconcile ledger counts with the actual table row counts for each known sensor type.

        ``rows_acknowledged`` and ``rows_stored`` differ only if another writer modified the table,
        or if a commit crashed and has not been completed yet.
        """
        is_acked = col("status") == ACKED
        ledger_df = self.ledger.read().filter(
            is_known_type(col("sensor_type"), self.sensors)
        )
        ledger_counts_df = ledger_df.groupBy("sensor_type").agg(
            count_if(is_acked).alias("acknowledged"),
            count_if(is_acked & (col("record_count") == 0)).alias("empty"),
            count_if(~is_acked).alias("held"),
            F.sum("row_count").alias("rows_acknowledged"),
        )
        stored_counts_df = (
            self.readings().groupBy("sensor_type").agg(count("*").alias("rows_stored"))
        )
        return ledger_counts_df.join(stored_counts_df, "sensor_type", "full").fillna(0)

    def _append(
        self, readings_df: DataFrame, sensor: SensorType, commit_id: str
    ) -> str | None:
        """Append one sensor type's readings. Return the failure reason, or None on success."""
        if _PART_COLUMN in readings_df.columns:
            # Rows added after the snapshot was taken, e.g. when a table catches up, have a null partition value.
            readings_df = readings_df.filter(
                col(_PART_COLUMN).isNull()
                | (col(_PART_COLUMN) == self.sensors.index(sensor) + 1)
            )
        try:
            self.destinations[sensor.name].append(
                select_sensor_readings(readings_df, sensor), commit_id
            )
        except Exception as error:
            if not (reason := get_write_failure_reason(error)):
                raise
            log.error(
                "commit %s holds its %s rows (%s): %.500s",
                commit_id,
                sensor.name,
                reason,
                error,
            )
            return reason
        return None

    def _outcomes(
        self,
        batch_df: DataFrame,
        accepted_type: Column,
        failures: Mapping[str, str],
        commit_id: str,
    ) -> DataFrame:
        def lookup_by_type(mapping: Mapping[str, str]) -> Column:
            return switch(
                accepted_type, {name: lit(value) for name, value in mapping.items()}
            ).cast("string")

        reason = col("reason")
        record_count = col("record_count").cast("long")
        outcomes_df = batch_df.withColumn(
            "reason", coalesce(reason, lookup_by_type(failures))
        ).filter(_is_new(batch_df) | reason.isNull())
        return _clear_accepted_payloads(outcomes_df).withColumns(
            {
                "commit_id": lit(commit_id),
                "status": when(reason.isNull(), ACKED).otherwise(HELD),
                "error_class": error_class(reason),
                "table_name": lookup_by_type(
                    {name: table.name for name, table in self.destinations.items()}
                ),
                "record_count": record_count,
                "row_count": when(reason.isNull(), record_count).otherwise(0),
            }
        )


def _is_new(df: DataFrame) -> Column:
    return (
        ~col(ALREADY_HELD).eqNullSafe(True) if ALREADY_HELD in df.columns else lit(True)
    )


def _clear_accepted_payloads(df: DataFrame) -> DataFrame:
    """Null out the raw payloads of accepted rows, since they take more space than the parsed readings."""
    is_held = col("reason").isNotNull()
    return df.withColumns(
        {
            name: when(is_held, col(name))
            for name in _PAYLOAD_COLUMNS
            if name in df.columns
        }
    )
