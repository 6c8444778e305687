"""Deduplicate, compact and roll up stored tables to reduce their size and speed up reads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from wattloom.functions.columns import finite_or_null
from wattloom.functions.times import hour_start, utc_day
from wattloom.sensors import POINT_KEY, TIME_COL
from wattloom.session import materialize
from wattloom.sinks import DailyTable

HOURLY_SUMMARY_SCHEMA = (
    "building_id string, measurement_point_id string, hour_start timestamp,"
    " row_count long, value_count long, min_value double, max_value double, mean_value double"
)


class RowCountMismatchError(Exception):
    """Raised when the output row count of a rewrite differs from its input row count."""


def drop_exact_duplicates(readings: DataFrame, target: DailyTable) -> DataFrame:
    """Overwrite ``target`` with the distinct rows of ``readings`` and return them with a ``copies`` count."""
    deduplicated_df = materialize(
        readings.groupBy(*target.schema.names).agg(count("*").alias("copies")),
        "distinct-rows",
    )
    target.replace(deduplicated_df)
    return deduplicated_df


def compact(readings: DataFrame, target: DailyTable) -> int:
    """Overwrite ``target`` with ``readings``, compacted into a few files per day, and return the row count.

    The new files are committed only if their row count matches the source.
    """
    expected_count = readings.count()

    def validate_row_count(written_df: DataFrame) -> None:
        actual_count = written_df.count()
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"{target.folder.path}: {actual_count} rows written of {expected_count}"
            )

    return target.replace(readings, check=validate_row_count)


def summarise_by_day(readings: DataFrame) -> DataFrame:
    """Return the row count, distinct point count and time range per ``sensor_type`` and day."""
    return readings.groupBy("sensor_type", utc_day(TIME_COL).alias("day")).agg(
        count("*").alias("row_count"),
        count_distinct(*POINT_KEY).alias("points"),
        F.min(TIME_COL).alias("first_at"),
        F.max(TIME_COL).alias("last_at"),
    )


def roll_up_old_readings(
    raw: DailyTable, summary: DailyTable, cutoff: datetime, measure: str = "value"
) -> list[str]:
    """Roll up rows before ``cutoff`` into hourly summaries, delete them from ``raw`` and return the affected days.

    Late-arriving rows are merged into the summaries by the next run. The summary is written
    first, with a commit ID derived from the current version of ``raw``. If a run crashes between
    the two writes, the next run completes it without double counting, provided that ``raw`` has
    not been modified in the meantime.
    """
    is_old = col(TIME_COL) < lit(cutoff)
    cutoff_day = cutoff.astimezone(UTC).date().isoformat()
    affected_days = raw.parts_of(
        raw.read([day for day in raw.parts() if day <= cutoff_day]).filter(is_old)
    )
    if not affected_days:
        return affected_days

    commit_id = f"from-{raw.last_commit()}"
    if not summary.has_commit(commit_id):
        value = finite_or_null(measure)
        weighted_sum = F.sum(col("mean_value") * col("value_count"))
        new_summaries_df = (
            raw.read(affected_days)
            .filter(is_old)
            .select(
                *POINT_KEY,
                hour_start(TIME_COL),
                lit(1).cast("long"),
                value.isNotNull().cast("long"),
                value,
                value,
                value,
            )
        )
        merged_df = (
            summary.read(affected_days)
            .union(new_summaries_df)
            .groupBy(*POINT_KEY, "hour_start")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("value_count").alias("value_count"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                try_divide(weighted_sum, F.sum("value_count")).alias("mean_value"),
            )
        )
        summary.replace(merged_df, affected_days, commit_id)
    raw.replace(raw.read(affected_days).filter(~is_old), affected_days)
    return affected_days
