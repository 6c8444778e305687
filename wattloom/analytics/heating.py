"""Heat and gas meter analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    timestamp_micros,
    when,
)

from wattloom.functions.columns import is_finite
from wattloom.functions.times import (
    HOUR,
    MINUTE,
    hour_of_day,
    micros_between,
    period_number,
    add_micros,
    utc_day,
)
from wattloom.operators.series import deduplicated_samples, slice_for, with_next_sample
from wattloom.sensors import POINT_KEY, TIME_COL


def compute_temperature_spread(heat: DataFrame) -> DataFrame:
    """Compute the flow-weighted difference between supply and return temperature per heat meter and day."""
    supply_temp, return_temp, flow = map(
        col, ("supply_temperature", "return_temperature", "instant_flow")
    )
    return (
        heat.filter(
            col(TIME_COL).isNotNull()
            & is_finite(supply_temp)
            & is_finite(return_temp)
            & is_finite(flow)
            & (flow > 0)
        )
        .distinct()
        .groupBy(*POINT_KEY, utc_day(TIME_COL).alias("day"))
        .agg(
            count("*").alias("readings"),
            (F.sum((supply_temp - return_temp) * flow) / F.sum(flow)).alias(
                "weighted_delta"
            ),
            (F.sum(return_temp * flow) / F.sum(flow)).alias("weighted_return"),
            F.min(supply_temp - return_temp).alias("min_delta"),
            count_if(return_temp > supply_temp).alias("inverted"),
        )
    )


def resample(
    readings: DataFrame, measure: str, step: int = 15 * MINUTE, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Resample a measure to a regular time grid, interpolating linearly between samples at most ``max_gap`` apart."""
    sample_pairs = with_next_sample(
        deduplicated_samples(readings, measure),
        POINT_KEY,
        max_gap,
        max(max_gap, slice_for(readings)),
    )
    gap = micros_between(TIME_COL, "next_at")
    first_tick = period_number(add_micros(TIME_COL, -1), step) + 1
    last_tick = period_number(coalesce(add_micros("next_at", -1), TIME_COL), step)
    grid = sample_pairs.withColumn(
        "tick", explode(when(first_tick <= last_tick, sequence(first_tick, last_tick)))
    )

    grid_at = timestamp_micros(col("tick") * step)
    value = col("value")
    is_interpolated = grid_at > col(TIME_COL)
    interpolated_value = value + (col("next_value") - value) * (
        micros_between(TIME_COL, grid_at) / gap
    )
    return grid.select(
        *POINT_KEY,
        grid_at.alias("grid_at"),
        when(is_interpolated, interpolated_value).otherwise(value).alias(measure),
        is_interpolated.alias("interpolated"),
    )


def detect_continuous_flow(gas: DataFrame, min_hours: int = 20) -> DataFrame:
    """Flag continuous flow, which may indicate a leak, per gas meter and day, and count consecutive flagged days."""
    distinct_hours = bit_count(
        bit_or(call_function("shiftleft", lit(1), hour_of_day(TIME_COL)))
    )
    daily_flow = (
        deduplicated_samples(gas, "instant_flow")
        .groupBy(*POINT_KEY, utc_day(TIME_COL).alias("day"))
        .agg(distinct_hours.alias("hours"), F.min("value").alias("min_flow"))
    )
    daily_flow = daily_flow.withColumn(
        "continuous", (col("hours") >= min_hours) & (col("min_flow") > 0)
    )

    window = Window.partitionBy(*POINT_KEY).orderBy("day")
    day = col("day")
    is_continuous = col("continuous")
    extends_streak = lag(is_continuous).over(window) & (
        datediff(day, lag(day).over(window)) == 1
    )
    daily_flow = daily_flow.withColumn(
        "start", when(extends_streak, lit(None)).otherwise(day)
    )
    streak_days = when(
        is_continuous, datediff(day, F.max("start").over(window)) + 1
    ).otherwise(0)
    return daily_flow.withColumn("streak_days", streak_days).drop("start")
