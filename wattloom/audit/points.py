"""Health reports for measurement points: sampling intervals, reporting gaps, stuck values and counter resets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    lower,
    row_number,
    trim,
    when,
)

from wattloom.audit.tables import SensorTables
from wattloom.functions.times import DAY, SECOND, micros_between, add_micros
from wattloom.operators.percentiles import exact_percentiles
from wattloom.operators.records import union_by_type
from wattloom.operators.series import (
    sample_intervals,
    find_label_runs,
    samples_by_measure,
    signal_samples,
    slice_for,
    with_lag_lead,
)
from wattloom.operators.skew import salted_join
from wattloom.sensors import POINT_KEY, READING_KEY, TIME_COL, TYPED_POINT_KEY
from wattloom.session import materialize


def build_point_catalog(tables: SensorTables, silent_after: int = DAY) -> DataFrame:
    """Return each point's time range, median sampling interval and inactivity flag.

    A point is ``silent`` if it has no timestamped readings, or if its last one is more than
    ``silent_after`` microseconds older than the latest reading across all points.
    """
    readings = _union_reading_keys(tables)
    time_ranges = readings.groupBy(*TYPED_POINT_KEY).agg(
        count("*").alias("row_count"),
        F.min(TIME_COL).alias("first_at"),
        F.max(TIME_COL).alias("last_at"),
    )
    medians = _compute_median_intervals(
        materialize(sample_intervals(readings, TYPED_POINT_KEY), "intervals")
    )
    latest_time = readings.agg(F.max(TIME_COL)).scalar()
    return time_ranges.join(medians, list(TYPED_POINT_KEY), "left").select(
        *TYPED_POINT_KEY,
        "row_count",
        when(col("last_at").isNull(), 0)
        .otherwise(coalesce("total", lit(0)) + 1)
        .alias("instants"),
        "first_at",
        "last_at",
        (col("usual") / SECOND).alias("usual_seconds"),
        coalesce(
            micros_between("last_at", latest_time) > silent_after, lit(True)
        ).alias("silent"),
    )


def find_reporting_gaps(tables: SensorTables, factor: int = 3) -> DataFrame:
    """Return gaps between a point's readings that exceed ``factor`` times its median sampling interval."""
    intervals = materialize(
        sample_intervals(_union_reading_keys(tables), TYPED_POINT_KEY), "intervals"
    )
    interval = col("interval")
    medians = materialize(_compute_median_intervals(intervals), "usual-intervals")
    gaps = salted_join(intervals, medians, TYPED_POINT_KEY, [TIME_COL]).filter(
        interval > factor * col("usual")
    )
    return gaps.select(
        *TYPED_POINT_KEY,
        add_micros(TIME_COL, -interval).alias("gap_start"),
        col(TIME_COL).alias("gap_end"),
        (interval / SECOND).alias("gap_seconds"),
        (col("usual") / SECOND).alias("usual_seconds"),
    )


def find_stuck_runs(tables: SensorTables, min_samples: int = 6) -> DataFrame:
    """Return runs in which a point's signal has the same non-zero value for at least ``min_samples`` samples."""
    is_stuck = (col("samples") >= min_samples) & (col("label") != 0)
    stuck_runs = find_label_runs(
        signal_samples(tables, slice_for(*tables.values())),
        TYPED_POINT_KEY,
        col("value"),
        is_stuck,
    )
    return stuck_runs.select(
        *TYPED_POINT_KEY,
        "started_at",
        "ended_at",
        "samples",
        col("label").alias("value"),
    )


def find_counter_resets(tables: SensorTables) -> DataFrame:
    """Return cumulative counter samples that are lower than the previous sample."""
    counters = union_by_type(
        {
            sensor: samples_by_measure(df, sensor.counters)
            for sensor, df in tables.items()
        }
    )
    lag_columns = {"previous_at": (TIME_COL, -1), "previous_value": ("value", -1)}
    has_decreased = col("value") < col("previous_value")
    resets = with_lag_lead(
        counters,
        [*TYPED_POINT_KEY, "measure"],
        lag_columns,
        has_decreased,
        slice_for(*tables.values()),
    )
    return resets.select(*TYPED_POINT_KEY, "measure", TIME_COL, "value", *lag_columns)


def find_identifier_variants(tables: SensorTables) -> DataFrame:
    """Return points whose identifiers differ from the most frequent variant only in case or surrounding spaces.

    Ingestion does not normalize identifiers, so these variants split one sensor's history across keys.
    """
    normalized_building, normalized_point = (lower(trim(name)) for name in POINT_KEY)
    point_counts = (
        _union_reading_keys(tables)
        .groupBy(*TYPED_POINT_KEY)
        .agg(count("*").alias("row_count"))
    )
    variant_window = Window.partitionBy(
        "sensor_type", normalized_building, normalized_point
    ).orderBy(desc("row_count"), *POINT_KEY)
    canonical_columns = {
        "usual_building_id": first(POINT_KEY[0]).over(variant_window),
        "usual_point_id": first(POINT_KEY[1]).over(variant_window),
        "usual_row_count": first("row_count").over(variant_window),
    }
    ranked = point_counts.withColumns(
        {**canonical_columns, "place": row_number().over(variant_window)}
    )
    return ranked.filter(col("place") > 1).drop("place")


def _union_reading_keys(tables: SensorTables) -> DataFrame:
    return union_by_type(
        {sensor: df.select(*READING_KEY) for sensor, df in tables.items()}
    )


def _compute_median_intervals(intervals: DataFrame) -> DataFrame:
    """Return each point's interval count (``total``) and lower median interval (``usual``).

    Two histogram levels are enough: a point's history can contain only a limited number of long
    intervals, and short intervals have few distinct values.
    """
    return exact_percentiles(
        intervals,
        TYPED_POINT_KEY,
        "interval",
        {"usual": 0.5},
        interpolate=False,
        leading_bits=[10],
    )
