"""Imputation of missing air-quality values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattloom.functions.columns import finite_or_null
from wattloom.functions.times import HOUR, hour_slot, micros_between, period_number
from wattloom.operators.series import with_nearest_non_null
from wattloom.operators.skew import find_hot_keys, key_sizes, salted_join
from wattloom.sensors import POINT_KEY, READING_KEY, TIME_COL
from wattloom.session import materialize

_MIN_SLOT_SAMPLES = 3
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def is_in_holdout(time: Column) -> Column:
    """Return whether ``time`` is in the holdout set: three-hour blocks that rotate through all times of day."""
    return pmod(period_number(time, HOUR), lit(29)) < 3


def impute(
    readings: DataFrame, measure: str = "value", hide: Column | None = None
) -> DataFrame:
    """Return an ``estimate`` for each timestamp without a finite value and for each sample masked by ``hide``.

    The estimate is a linear interpolation between the nearest unmasked samples, adjusted by the point's
    weekday or weekend profile in proportion to the variance that the profile explains. A neighbour far
    outside the point's typical range is ignored unless there is no in-range alternative.
    """
    value = col("value")
    samples_df = (
        readings.filter(col(TIME_COL).isNotNull())
        .groupBy(*READING_KEY)
        .agg(F.max(finite_or_null(measure)).alias("value"))
    )
    is_masked = value.isNotNull() & (lit(False) if hide is None else hide)
    samples_df = materialize(
        samples_df.select(
            *READING_KEY,
            when(~is_masked, value).alias("value"),
            is_masked.alias("hidden"),
        ),
        "instants",
    )

    missing_df = with_nearest_non_null(samples_df, POINT_KEY, value).filter(
        value.isNull()
    )
    missing_df = salted_join(
        missing_df,
        _daily_profiles(samples_df),
        POINT_KEY,
        [TIME_COL],
        crowded=find_hot_keys(key_sizes(samples_df, POINT_KEY)),
    )

    def null_if_outlier(neighbour_col: str) -> Column:
        return when(
            col(neighbour_col)["value"].between(col("floor"), col("ceiling")),
            col(neighbour_col),
        )

    def choose_neighbour(preferred_col: str, fallback_col: str) -> Column:
        return coalesce(
            null_if_outlier(preferred_col),
            null_if_outlier(fallback_col),
            preferred_col,
            fallback_col,
        )

    missing_df = missing_df.withColumns(
        {
            "before": choose_neighbour("before", "after"),
            "after": choose_neighbour("after", "before"),
        }
    )
    before, after = col("before"), col("after")
    elapsed, span = (
        micros_between(before["time"], time) for time in (TIME_COL, after["time"])
    )
    elapsed_fraction = coalesce(try_divide(elapsed, span), lit(0.0))

    def interpolate(start: Column, end: Column) -> Column:
        return start + (end - start) * elapsed_fraction

    def get_profile_value(time: Column) -> Column:
        return col("course")[hour_slot(time)]

    seasonal_adjustment = col("trust") * (
        get_profile_value(col(TIME_COL))
        - interpolate(
            get_profile_value(before["time"]), get_profile_value(after["time"])
        )
    )
    estimate = interpolate(before["value"], after["value"]) + coalesce(
        seasonal_adjustment, lit(0.0)
    )
    return missing_df.select(*READING_KEY, "hidden", estimate.alias("estimate"))


def _daily_profiles(samples_df: DataFrame) -> DataFrame:
    """Return each point's median by hour and day type, the fraction of variance this explains, and outlier bounds."""
    slot_stats_df = (
        samples_df.filter(col("value").isNotNull())
        .groupBy(*POINT_KEY, hour_slot(TIME_COL).alias("slot"))
        .agg(
            count("*").alias("samples"),
            percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    has_enough_samples = col("samples") >= _MIN_SLOT_SAMPLES
    slot_median = when(has_enough_samples, median)
    slot_iqr = when(has_enough_samples, q3 - q1)
    between_variance = var_pop(slot_median)
    within_variance = avg(F.pow(slot_iqr / _IQR_PER_SIGMA, 2))
    min_median = F.min(slot_median)
    max_median = F.max(slot_median)
    margin = 2 * (max_median - min_median) + 6 * F.median(slot_iqr)
    return slot_stats_df.groupBy(*POINT_KEY).agg(
        map_from_entries(
            collect_list(when(has_enough_samples, struct("slot", median)))
        ).alias("course"),
        try_divide(between_variance, between_variance + within_variance).alias("trust"),
        (min_median - margin).alias("floor"),
        (max_median + margin).alias("ceiling"),
    )
