"""Hourly load forecasting for electricity meters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    when,
)

from wattloom.analytics.demand import get_power_samples
from wattloom.functions.times import HOUR, hour_of_day, hour_slot, add_micros
from wattloom.operators.series import hourly_means
from wattloom.sensors import POINT_KEY, TIME_COL

_RECENT_WINDOW = 48 * HOUR
_LEVEL_RANGE = (1 / 3, 3.0)


def forecast_load(
    gems: DataFrame, start: datetime, hours: int = 48, min_training_hours: int = 12
) -> DataFrame:
    """Forecast each meter's hourly mean power for ``hours`` hours from ``start``, training on earlier rows only.

    The seasonal profile is the median load per hour of day, separately for weekdays and weekends. It is
    scaled by the ratio of the last two days' load to the profile, to track lasting changes in usage. A slot
    with no training data falls back to the mean for that hour across all days, then to the overall mean.
    """
    origin, load = lit(start), col("value")
    hourly_df = hourly_means(get_power_samples(gems.filter(col(TIME_COL) < origin)))
    hourly_df = hourly_df.withColumns(
        {"slot": hour_slot("hour_start"), "hour": hour_of_day("hour_start")}
    )
    # Each meter now has one row per calendar hour, regardless of how many readings it has.
    hourly_df = hourly_df.repartition(*POINT_KEY).withColumns(
        {
            "usual": median(load).over(Window.partitionBy(*POINT_KEY, "slot")),
            "any_day": avg(load).over(Window.partitionBy(*POINT_KEY, "hour")),
        }
    )

    def collect_as_map(key_col: str, value_col: str) -> Column:
        return map_from_entries(collect_set(struct(key_col, value_col)))

    is_recent = col("hour_start") >= add_micros(origin, -_RECENT_WINDOW)
    level = coalesce(median(when(is_recent, try_divide(load, "usual"))), lit(1.0))
    models_df = hourly_df.groupBy(*POINT_KEY).agg(
        count("*").alias("training_hours"),
        collect_as_map("slot", "usual").alias("usual"),
        collect_as_map("hour", "any_day").alias("any_day"),
        avg(load).alias("any_time"),
        least(greatest(level, lit(_LEVEL_RANGE[0])), lit(_LEVEL_RANGE[1])).alias(
            "level"
        ),
    )

    horizon_df = models_df.filter(
        col("training_hours") >= min_training_hours
    ).withColumn("ahead", explode(sequence(lit(0), lit(hours - 1))))
    horizon_df = horizon_df.withColumn(
        "hour_start", add_micros(origin, col("ahead").cast("long") * HOUR)
    )
    seasonal_forecast = col("usual")[hour_slot("hour_start")] * col("level")
    forecast = coalesce(
        seasonal_forecast, col("any_day")[hour_of_day("hour_start")], "any_time"
    )
    return horizon_df.select(
        *POINT_KEY, "hour_start", "training_hours", forecast.alias("forecast_w")
    )
