"""Skew-resistant ordered operations on time series of any length.

A series is the set of rows that share the same ``keys``, with at most one row per ``recorded_at``.
One series may hold a large fraction of a table, so nothing here sorts a whole series in one task.
Rows are partitioned by series and time *slice*, and only a few rows per slice are then combined to
handle slice boundaries. ``slice_length`` defaults to a value based on the densest series: see
``choose_slice_length``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    first,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from wattloom.functions.columns import finite_or_null, is_finite
from wattloom.functions.times import (
    DAY,
    floor_div,
    hour_start,
    micros_between,
    period_number,
    add_micros,
    utc_day,
)
from wattloom.operators.records import union_by_type
from wattloom.operators.skew import ROWS_PER_SHARE, repartition_by_row_count, key_sizes
from wattloom.sensors import (
    POINT_KEY,
    READING_KEY,
    TIME_COL,
    TYPED_POINT_KEY,
    SensorType,
)

SLICE = "_slice"
# Decay is computed in epochs of this many half-lives; beyond the maximum lookback a weight underflows to zero as a double.
_HALF_LIVES_PER_EPOCH = 24
_MAX_LOOKBACK_EPOCHS = 46
_MIN_SLICE_LENGTH = DAY >> 13


def deduplicated_samples(
    readings: DataFrame, measure: str, keys: Sequence[str] = POINT_KEY
) -> DataFrame:
    """Deduplicate readings to one ``value`` per point and timestamp, keeping the largest finite value."""
    valid_df = readings.filter(col(TIME_COL).isNotNull() & is_finite(measure))
    return valid_df.groupBy(*keys, TIME_COL).agg(F.max(measure).alias("value"))


def samples_by_measure(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return deduplicated samples of several measures, identified by ``measure``, using one scan and one shuffle."""
    max_exprs = (F.max(finite_or_null(name)).alias(name) for name in measures)
    deduplicated_df = (
        readings.filter(col(TIME_COL).isNotNull())
        .groupBy(*POINT_KEY, TIME_COL)
        .agg(*max_exprs)
    )
    return deduplicated_df.unpivot(
        [*POINT_KEY, TIME_COL], list(measures), "measure", "value"
    ).filter(col("value").isNotNull())


def signal_samples(
    tables: Mapping[SensorType, DataFrame], slice_length: int | None = None
) -> DataFrame:
    """Return deduplicated samples of each sensor type's signal, identified by ``sensor_type``.

    If ``slice_length`` is given, the result includes ``SLICE`` and is partitioned by point and slice into
    tasks of bounded size. Per-slice operations then need no further shuffle.
    """
    signals = {
        sensor: df.select(*READING_KEY, col(sensor.signal).alias("value"))
        for sensor, df in tables.items()
    }
    df, slice_keys = union_by_type(signals), [*TYPED_POINT_KEY, SLICE]
    if slice_length is None:
        return deduplicated_samples(df, "value", TYPED_POINT_KEY)
    row_count = df.count()
    if slice_length <= _MIN_SLICE_LENGTH:
        # Slicing cannot split many rows with the same timestamp, so deduplicate them before repartitioning.
        df = deduplicated_samples(df, "value", TYPED_POINT_KEY)
    return deduplicated_samples(
        repartition_by_row_count(_with_slice(df, slice_length), slice_keys, row_count),
        "value",
        slice_keys,
    )


def hourly_means(series: DataFrame, keys: Sequence[str] = POINT_KEY) -> DataFrame:
    """Return the mean ``value`` of each series per ``hour_start``."""
    return series.groupBy(*keys, hour_start(TIME_COL).alias("hour_start")).agg(
        avg("value").alias("value")
    )


def choose_slice_length(
    series: DataFrame, keys: Sequence[str], rows_per_slice: int = ROWS_PER_SHARE
) -> int:
    """Return a slice length at which no series has more than ``rows_per_slice`` rows in a slice.

    The length starts at one day and is halved as needed, down to a minimum of about ten seconds.
    """
    length = DAY
    while length > _MIN_SLICE_LENGTH:
        oversized_slices = key_sizes(
            _with_slice(series, length), [*keys, SLICE], above=rows_per_slice
        )
        max_size = oversized_slices.agg(F.max("size")).first()[0]
        if max_size is None:
            break
        length = max(
            _MIN_SLICE_LENGTH, length >> ((max_size - 1) // rows_per_slice).bit_length()
        )
    return length


def slice_for(*readings: DataFrame) -> int:
    """Choose a slice length for the samples of these readings. Counts raw rows to avoid shuffling them twice."""
    timestamps_df = reduce(
        DataFrame.union, (df.select(*READING_KEY) for df in readings)
    )
    return choose_slice_length(
        timestamps_df.filter(col(TIME_COL).isNotNull()), POINT_KEY
    )


def with_lag_lead(
    series: DataFrame,
    keys: Sequence[str],
    offset_specs: Mapping[str, tuple[str, int]],
    predicate: Column,
    slice_length: int | None = None,
) -> DataFrame:
    """Add lag and lead columns, then filter by ``predicate``, which may refer to them.

    ``offset_specs`` maps each new column name to a source column and an offset: -1 is the previous row.
    Only rows that are near a slice boundary or match ``predicate`` go through the second shuffle, which
    resolves offsets across slices.
    """
    slice_length = slice_length or choose_slice_length(series, keys)
    offsets = [0, *(offset for _, offset in offset_specs.values())]
    max_lag, max_lead = -min(offsets), max(offsets)
    slice_window = _slice_window(keys)
    boundary_window = Window.partitionBy(*keys, _boundary_group_key()).orderBy(TIME_COL)

    def build_offset_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(source, offset).over(window)
            for name, (source, offset) in offset_specs.items()
        }

    def is_near_boundary(rows_before: int, rows_after: int) -> Column:
        return (
            lag(TIME_COL, rows_before).over(slice_window).isNull()
            | lead(TIME_COL, rows_after).over(slice_window).isNull()
        )

    boundary_flags = {
        "_cut_off": is_near_boundary(max_lag, max_lead),
        "_at_a_seam": is_near_boundary(max_lag + max_lead, max_lag + max_lead),
    }
    df = (
        _with_slice(series, slice_length)
        .withColumns({**build_offset_cols(slice_window), **boundary_flags})
        .filter(col("_at_a_seam") | predicate)
    )
    corrected_cols = {
        name: when(col("_cut_off"), value).otherwise(col(name))
        for name, value in build_offset_cols(boundary_window).items()
    }
    return df.withColumns(corrected_cols).filter(predicate).drop(SLICE, *boundary_flags)


def with_next_sample(
    series: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    slice_length: int | None = None,
) -> DataFrame:
    """Add ``next_at`` and ``next_value`` from the next sample, or nulls if there is none within ``max_gap``.

    Samples at the start of a slice are replicated into the previous slice, so one sort is enough.
    """
    slice_length = slice_length or max(max_gap, choose_slice_length(series, keys))
    own_slice = period_number(TIME_COL, slice_length)
    earliest_slice = period_number(add_micros(TIME_COL, -max_gap), slice_length)
    df = series.withColumn(SLICE, explode(sequence(earliest_slice, own_slice)))
    slice_window = _slice_window(keys)
    is_within_gap = (
        micros_between(TIME_COL, lead(TIME_COL).over(slice_window)) <= max_gap
    )
    lead_cols = {
        "next_at": lead(TIME_COL).over(slice_window),
        "next_value": lead("value").over(slice_window),
    }
    df = df.withColumns(
        {name: when(is_within_gap, value) for name, value in lead_cols.items()}
    )
    return df.filter(col(SLICE) == own_slice).drop(SLICE)


def daily_counter_increases(
    counters: DataFrame, keys: Sequence[str], slice_length: int | None = None
) -> DataFrame:
    """Aggregate cumulative counters per ``day``: number of ``samples``, total increase (``rise``) and ``resets``.

    A delta belongs to the day of its later sample. A negative delta is a reset and counts as zero.
    ``rise`` is null if the day contains only the series' first sample. ``first_at`` is the day's first
    timestamp, and ``previous_at`` and ``next_at`` are the nearest timestamps on other days.
    ``slice_length`` must divide a day evenly.
    """
    slice_length = slice_length or choose_slice_length(counters, keys)
    if DAY % slice_length:
        raise ValueError("slice_length must divide a day")
    value, delta = col("value"), col("step")
    df = _with_slice(counters, slice_length).withColumn(
        "step", value - lag(value).over(_slice_window(keys))
    )
    increase = when(delta < 0, 0.0).otherwise(delta)
    slices = df.groupBy(*keys, SLICE).agg(
        F.count("*").alias("samples"),
        F.sum(increase).alias("rise"),
        count_if(delta < 0).alias("resets"),
        F.min(TIME_COL).alias("first_at"),
        F.max(TIME_COL).alias("last_at"),
        min_by(value, TIME_COL).alias("first_value"),
        max_by(value, TIME_COL).alias("last_value"),
    )
    series_window = Window.partitionBy(*keys).orderBy(SLICE)
    boundary_cols = {
        "step": col("first_value") - lag("last_value").over(series_window),
        "previous_at": lag("last_at").over(series_window),
        "next_at": lead("first_at").over(series_window),
    }
    return (
        slices.withColumns(boundary_cols)
        .groupBy(*keys, utc_day("first_at").alias("day"))
        .agg(
            F.sum("samples").alias("samples"),
            F.sum(coalesce(col("rise") + increase, "rise", increase)).alias("rise"),
            (F.sum("resets") + count_if(delta < 0)).alias("resets"),
            F.min("first_at").alias("first_at"),
            min_by("previous_at", SLICE).alias("previous_at"),
            max_by("next_at", SLICE).alias("next_at"),
        )
    )


def sample_intervals(
    timestamps_df: DataFrame, keys: Sequence[str], slice_length: int | None = None
) -> DataFrame:
    """Return the ``interval`` in microseconds ending at each distinct ``recorded_at`` except the first.

    The input may contain duplicate timestamps.
    """
    timestamps_df = timestamps_df.select(*keys, TIME_COL).filter(
        col(TIME_COL).isNotNull()
    )
    df = _with_slice(
        timestamps_df, slice_length or choose_slice_length(timestamps_df, keys)
    )
    within_slice_df = df.distinct().select(
        *keys, TIME_COL, lag(TIME_COL).over(_slice_window(keys)).alias("start")
    )
    slices = df.groupBy(*keys, SLICE).agg(
        F.min(TIME_COL).alias(TIME_COL), F.max(TIME_COL).alias("last_at")
    )
    cross_slice_df = slices.select(
        *keys, TIME_COL, lag("last_at").over(Window.partitionBy(*keys).orderBy(SLICE))
    )
    intervals_df = within_slice_df.union(cross_slice_df).filter(
        col("start").isNotNull()
    )
    return intervals_df.select(
        *keys, TIME_COL, micros_between("start", TIME_COL).alias("interval")
    )


def with_nearest_non_null(
    series: DataFrame,
    keys: Sequence[str],
    value: Column,
    slice_length: int | None = None,
) -> DataFrame:
    """Add ``before`` and ``after``: the time and value of the nearest rows with a non-null ``value``, at any distance."""
    non_null_sample = when(
        value.isNotNull(), struct(col(TIME_COL).alias("time"), value.alias("value"))
    )
    df = _with_slice(
        series, slice_length or choose_slice_length(series, keys)
    ).withColumn("_known", non_null_sample)
    asc_window, desc_window = (
        Window.partitionBy(*keys).orderBy(order) for order in (asc(SLICE), desc(SLICE))
    )
    cross_slice_df = (
        df.groupBy(*keys, SLICE)
        .agg(F.max("_known").alias("before"), F.min("_known").alias("after"))
        .withColumn("before", F.max("before").over(_preceding_rows(asc_window)))
        .withColumn("after", F.min("after").over(_preceding_rows(desc_window)))
    )
    nearest_cols = {
        "before": coalesce(
            F.max("_known").over(_preceding_rows(_slice_window(keys))), "before"
        ),
        "after": coalesce(
            F.min("_known").over(_preceding_rows(_slice_window(keys, desc(TIME_COL)))),
            "after",
        ),
    }
    return (
        df.join(cross_slice_df, [*keys, SLICE])
        .withColumns(nearest_cols)
        .drop(SLICE, "_known")
    )


def find_label_runs(
    series: DataFrame,
    keys: Sequence[str],
    label: Column,
    predicate: Column,
    slice_length: int | None = None,
) -> DataFrame:
    """Return the maximal runs of consecutive samples with the same ``label``, filtered by ``predicate``.

    A null label continues the current run. Each run has its ``label``, ``started_at``, ``ended_at``,
    number of ``samples``, ``lowest`` and ``highest`` value, and ``next_at``, the timestamp of the next sample.
    An existing ``SLICE`` column is reused.
    """
    time_cols = (col(TIME_COL).alias(name) for name in ("started_at", "ended_at"))
    value_cols = (col("value").alias(name) for name in ("lowest", "highest"))
    sliced_df = (
        series
        if SLICE in series.columns
        else _with_slice(series, slice_length or choose_slice_length(series, keys))
    )
    single_sample_runs = sliced_df.select(
        *keys,
        SLICE,
        label.alias("label"),
        *time_cols,
        lit(1).alias("samples"),
        *value_cols,
        lit(False).alias("_apart"),
    )
    slice_window = _slice_window(keys, "started_at")
    next_at = lead("started_at").over(slice_window)
    # Partial runs that may extend into another slice: the last, the first, and one following unlabelled samples.
    is_boundary = next_at.isNull() | lag("label").over(slice_window).isNull()
    partial_runs = _merge_runs(single_sample_runs, [*keys, SLICE]).withColumns(
        {"next_at": next_at, "_at_a_seam": is_boundary}
    )
    partial_runs = partial_runs.filter(col("_at_a_seam") | predicate).withColumn(
        SLICE, _boundary_group_key()
    )

    follows_gap = coalesce(
        lag("next_at").over(slice_window) != col("started_at"), lit(False)
    )
    partial_runs = partial_runs.withColumns(
        {"next_at": coalesce("next_at", next_at), "_apart": follows_gap}
    )
    merged_runs = _merge_runs(
        partial_runs, [*keys, SLICE], max_by("next_at", "started_at").alias("next_at")
    )
    return merged_runs.filter(predicate).drop(SLICE)


def with_session_start(df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``started_at``, the start of each row's session. A gap longer than ``max_gap`` starts a new session.

    A slice of length ``max_gap`` cannot contain such a gap, so only slice boundaries are compared.
    Duplicate timestamps are allowed.
    """
    df = _with_slice(df, max_gap)
    series_window = Window.partitionBy(*keys).orderBy(SLICE)
    slices = df.groupBy(*keys, SLICE).agg(
        F.min(TIME_COL).alias("first_at"), F.max(TIME_COL).alias("last_at")
    )
    continues_session = (
        micros_between(lag("last_at").over(series_window), "first_at") <= max_gap
    )
    session_starts = slices.withColumn(
        "start", when(continues_session, lit(None)).otherwise(col("first_at"))
    )
    sessions = session_starts.select(
        *keys, SLICE, F.max("start").over(series_window).alias("started_at")
    )
    return df.join(sessions, [*keys, SLICE]).drop(SLICE)


def with_trailing_stats(
    series: DataFrame,
    keys: Sequence[str],
    window_length: int,
    slice_length: int | None = None,
) -> DataFrame:
    """Add ``window_samples``, ``window_mean`` and ``window_max`` over the trailing ``window_length`` at each sample.

    Slices are shortened to divide ``window_length`` evenly. A window then consists of the end of one slice, zero or
    more full slices, and the start of the sample's own slice. Both partial slices use running aggregates, so the
    cost doesn't depend on the number of samples in the window.
    """
    slice_length = math.gcd(
        window_length,
        min(window_length, slice_length or choose_slice_length(series, keys)),
    )
    value = col("value")
    is_expiry = col("_leaving")
    df = series.withColumn("_leaving", explode(array(lit(False), lit(True))))
    df = df.withColumn(
        "_at", unix_micros(TIME_COL) + when(is_expiry, window_length).otherwise(0)
    )
    df = df.withColumn(SLICE, floor_div(col("_at"), slice_length))
    arrived_window = _slice_window(keys, "_at").rangeBetween(
        Window.unboundedPreceding, 0
    )
    unexpired_window = _slice_window(keys, desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    partial_aggs = [
        [agg_fn(values).over(window) for agg_fn in (F.count, F.sum, F.max)]
        for values, window in (
            (when(~is_expiry, value), arrived_window),
            (when(is_expiry, value), unexpired_window),
        )
    ]
    if num_full_slices := window_length // slice_length - 1:
        full_slice_window = (
            Window.partitionBy(*keys).orderBy(SLICE).rangeBetween(-num_full_slices, -1)
        )
        totals = {
            "_count": F.sum(F.count(value)),
            "_sum": F.sum(F.sum(value)),
            "_max": F.max(F.max(value)),
        }
        full_slice_aggs = (
            total.over(full_slice_window).alias(name) for name, total in totals.items()
        )
        df = df.join(
            _with_slice(series, slice_length)
            .groupBy(*keys, SLICE)
            .agg(*full_slice_aggs),
            [*keys, SLICE],
        )
        partial_aggs.append([col(name) for name in totals])

    counts, sums, maxima = zip(*partial_aggs)
    count, total = (sum(map(zeroifnull, terms)) for terms in (counts, sums))
    stats = {
        "window_samples": count,
        "window_mean": try_divide(total, count),
        "window_max": greatest(*maxima),
    }
    return df.withColumns(stats).filter(~is_expiry).select(*series.columns, *stats)


def with_ewma(
    series: DataFrame,
    keys: Sequence[str],
    half_life: int,
    slice_length: int | None = None,
) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average of an irregular series with the given ``half_life``.

    The average differs from the latest sample by the sum of all earlier deltas, each decayed by its age. Within an
    *epoch* of a fixed number of half-lives, this is a running sum computed per slice. The remaining contribution
    of earlier epochs is carried forward.
    """
    epoch_length = _HALF_LIVES_PER_EPOCH * half_life
    slice_keys = [*keys, "_era", SLICE]
    value = col("value")
    slice_window = _slice_window([*keys, "_era"])
    epoch_window = Window.partitionBy(*keys, "_era").orderBy(SLICE)
    epoch_end = timestamp_micros((col("_era") + 1) * epoch_length)

    def decay(start: Column | str, end: Column) -> Column:
        return F.pow(lit(0.5), micros_between(start, end) / half_life)

    def compute_decayed_delta(current_value: Column, window: WindowSpec) -> Column:
        return zeroifnull(
            (lag(value).over(window) - current_value)
            * decay(lag(TIME_COL).over(window), epoch_end)
        )

    def build_state(delta_sum: Column) -> Column:
        smoothed = value + delta_sum / decay(TIME_COL, epoch_end)
        return struct(
            col(TIME_COL).alias("time"),
            col("_first").alias("first_value"),
            smoothed.alias("smoothed"),
        )

    def merge_states(previous: Column, current: Column) -> Column:
        carryover = (previous["smoothed"] - current["first_value"]) * decay(
            previous["time"], current["time"]
        )
        return current.withField(
            "smoothed", current["smoothed"] + coalesce(carryover, lit(0.0))
        )

    df = _with_slice(series, slice_length or choose_slice_length(series, keys))
    df = df.withColumn("_era", period_number(TIME_COL, epoch_length)).withColumn(
        "_step", compute_decayed_delta(value, slice_window)
    )
    df = df.withColumn(
        "_steps",
        F.sum("_step").over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
    )

    last_row_aggs = (
        max_by(name, TIME_COL).alias(name) for name in (TIME_COL, "value", "_steps")
    )
    slices = df.groupBy(*slice_keys).agg(
        *last_row_aggs, min_by(value, TIME_COL).alias("_opening")
    )
    slices = slices.withColumn(
        "_gain",
        compute_decayed_delta(col("_opening"), epoch_window)
        + lag("_steps", 1, 0.0).over(epoch_window),
    )
    slices = slices.withColumns(
        {
            "_earlier": F.sum("_gain").over(epoch_window),
            "_first": first("_opening").over(epoch_window),
        }
    )

    final_state = max_by(build_state(col("_earlier") + col("_steps")), SLICE)
    prior_states = collect_list(final_state).over(
        Window.partitionBy(*keys).orderBy("_era").rowsBetween(-_MAX_LOOKBACK_EPOCHS, -1)
    )
    initial_state = lit(None).cast(
        "struct<time:timestamp,first_value:double,smoothed:double>"
    )
    slice_starts = collect_list(struct(SLICE, "_earlier", "_first"))
    epochs = slices.groupBy(*keys, "_era").agg(
        prior_states.alias("_history"), slice_starts.alias("_starts")
    )
    epochs = epochs.withColumn(
        "_carried", aggregate("_history", initial_state, merge_states)
    )
    carryover_df = epochs.select(*keys, "_era", "_carried", inline("_starts"))
    smoothed = merge_states(
        col("_carried"), build_state(col("_earlier") + col("_steps"))
    )["smoothed"]
    return df.join(carryover_df, slice_keys).select(
        *series.columns, smoothed.alias("smoothed")
    )


def _merge_runs(
    partial_runs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge consecutive partial runs with the same label. A row flagged ``_apart`` always starts a new run."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_run_start = col("_apart") | ~col("label").eqNullSafe(lag("label").over(window))
    return (
        partial_runs.withColumn(
            "label", last("label", ignorenulls=True).over(running_window)
        )
        .withColumn("_run", count_if(is_run_start).over(running_window))
        .groupBy(*keys, "_run", "label")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("samples").alias("samples"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            *extra_aggs,
        )
        .drop("_run")
    )


def _with_slice(series: DataFrame, slice_length: int) -> DataFrame:
    return series.withColumn(SLICE, period_number(TIME_COL, slice_length))


def _boundary_group_key() -> Column:
    """Return a partition key that groups a series' boundary rows (``_at_a_seam``); other rows keep their slice."""
    return when(~col("_at_a_seam"), col(SLICE))


def _slice_window(keys: Sequence[str], order: Column | str = TIME_COL) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE).orderBy(order)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
