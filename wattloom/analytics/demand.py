"""Electrical demand time series, derived from the meters' ``total_w`` column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    percentile,
    percentile_approx,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wattloom.functions.columns import is_finite, named_struct
from wattloom.functions.times import (
    HOUR,
    SECOND,
    hour_of_day,
    hour_start,
    is_weekend,
    period_number,
    add_micros,
    utc_day,
)
from wattloom.operators.series import (
    SLICE,
    hourly_means,
    deduplicated_samples,
    signal_samples,
    slice_for,
    with_next_sample,
)
from wattloom.sensors import (
    BUILDING_COL,
    GAS,
    GEMS,
    HEAT,
    IAQ,
    POINT_KEY,
    READING_KEY,
    TIME_COL,
    TYPED_POINT_KEY,
    SensorType,
)

_ROLLUP_LEVELS = {
    "all": (),
    "day": ("day",),
    "building": (BUILDING_COL,),
    "building_day": (BUILDING_COL, "day"),
    "point": POINT_KEY,
}


def get_power_samples(gems: DataFrame) -> DataFrame:
    return deduplicated_samples(gems, "total_w")


def compute_building_demand(gems: DataFrame) -> DataFrame:
    """Return the sum of mean meter power (``demand``) and the meter count (``points``) per building and hour."""
    by_building_hour = hourly_means(get_power_samples(gems)).groupBy(
        BUILDING_COL, "hour_start"
    )
    return by_building_hour.agg(
        F.sum("value").alias("demand"), count("*").alias("points")
    )


def compute_peak_demand(gems: DataFrame) -> DataFrame:
    """Return the peak hourly demand per building and day, breaking ties by the earliest hour."""
    peak = F.min(
        struct((-F.round("demand", 6)).alias("order"), "hour_start", "demand", "points")
    )
    return (
        compute_building_demand(gems)
        .groupBy(BUILDING_COL, utc_day("hour_start").alias("day"))
        .agg(
            count("*").cast("int").alias("hours"),
            avg("demand").alias("mean_w"),
            peak["hour_start"].alias("peak_hour"),
            peak["demand"].alias("peak_w"),
            peak["points"].alias("peak_points"),
        )
    )


def compute_load_profile(gems: DataFrame) -> DataFrame:
    """Compute each building's hourly weekday and weekend load profile. Each group has one value per calendar day."""
    day_kind = when(is_weekend("hour_start"), "weekend").otherwise("weekday")
    percentiles = percentile("demand", [0.1, 0.9])
    return (
        compute_building_demand(gems)
        .groupBy(
            BUILDING_COL,
            day_kind.alias("day_kind"),
            hour_of_day("hour_start").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("days"),
            avg("demand").alias("mean_w"),
            percentiles[0].alias("p10_w"),
            percentiles[1].alias("p90_w"),
        )
    )


def compute_time_weighted_power(gems: DataFrame, max_hold: int = HOUR) -> DataFrame:
    """Compute energy and mean power per meter and hour, forward-filling each sample for at most ``max_hold``."""
    sample_pairs = with_next_sample(
        get_power_samples(gems), POINT_KEY, max_hold, max(max_hold, slice_for(gems))
    )
    intervals = sample_pairs.withColumn(
        "until", least("next_at", add_micros(TIME_COL, max_hold))
    )
    hours = sequence(
        period_number(TIME_COL, HOUR), period_number(add_micros("until", -1), HOUR)
    )
    start_micros = col("hour") * HOUR
    overlap_seconds = (
        least(unix_micros("until"), start_micros + HOUR)
        - greatest(unix_micros(TIME_COL), start_micros)
    ) / SECOND
    covered_seconds = F.sum(overlap_seconds)
    watt_seconds = F.sum(col("value") * overlap_seconds)
    return (
        intervals.withColumn("hour", explode(hours))
        .groupBy(*POINT_KEY, timestamp_micros(start_micros).alias("hour_start"))
        .agg(
            covered_seconds.alias("covered_seconds"),
            (watt_seconds / 3600).alias("energy_wh"),
            (watt_seconds / covered_seconds).alias("mean_w"),
        )
    )


def compute_power_rollup(gems: DataFrame) -> DataFrame:
    """Aggregate power statistics at five rollup levels, from the grand total down to individual meters.

    Samples are pre-aggregated to one row per meter and day to avoid replicating them for each level.
    """
    dimensions = [*POINT_KEY, "day"]
    value = col("value")
    daily_stats = (
        get_power_samples(gems)
        .groupBy(*POINT_KEY, utc_day(TIME_COL).alias("day"))
        .agg(
            count("*").alias("samples"),
            count_if(value < 0).alias("exporting"),
            F.min(value).alias("min_w"),
            F.max(value).alias("max_w"),
            F.sum(value).alias("sum_w"),
        )
    )

    def build_grouping_key(level: str) -> Column:
        key_cols = {
            name: when(lit(name in _ROLLUP_LEVELS[level]), col(name))
            for name in dimensions
        }
        return named_struct(level=lit(level), **key_cols)

    grouping_keys = inline(array(*map(build_grouping_key, _ROLLUP_LEVELS)))
    metric_cols = daily_stats.drop(*dimensions).columns
    return (
        daily_stats.select(
            grouping_keys, struct(*POINT_KEY).alias("point"), *metric_cols
        )
        .groupBy("level", *dimensions)
        .agg(
            F.sum("samples").alias("samples"),
            count_distinct("point").alias("points"),
            F.sum("exporting").alias("exporting"),
            F.min("min_w").alias("min_w"),
            F.max("max_w").alias("max_w"),
            (F.sum("sum_w") / F.sum("samples")).alias("mean_w"),
        )
    )


def compute_power_quantiles(gems: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate power quantiles per building using mergeable sketches with a rank error of 1/``accuracy``."""
    quantiles = {"p05_w": 0.05, "p50_w": 0.5, "p95_w": 0.95, "p99_w": 0.99}
    estimates = percentile_approx("total_w", list(quantiles.values()), accuracy)
    return (
        gems.filter(is_finite("total_w"))
        .groupBy(BUILDING_COL)
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def downsample_for_chart(gems: DataFrame, bucket_width: int = 6 * HOUR) -> DataFrame:
    """Downsample for line charts (M4), keeping the first, last, minimum and maximum sample per meter and time bucket."""
    value = col("value")
    sample = struct(TIME_COL, value.alias("total_w"))
    aggs_by_flag = {
        "is_first": min_by(sample, TIME_COL),
        "is_last": max_by(sample, TIME_COL),
        "is_min": min_by(sample, struct(value, TIME_COL)),
        "is_max": min_by(sample, struct((-value).alias("value"), TIME_COL)),
    }
    buckets = (
        get_power_samples(gems)
        .groupBy(*POINT_KEY, period_number(TIME_COL, bucket_width))
        .agg(*(agg.alias(flag) for flag, agg in aggs_by_flag.items()))
    )
    selected = buckets.select("*", inline(array_distinct(array(*aggs_by_flag))))
    return selected.select(
        *READING_KEY,
        "total_w",
        *((col(flag)[TIME_COL] == col(TIME_COL)).alias(flag) for flag in aggs_by_flag),
    )


def build_hourly_snapshot(tables: Mapping[SensorType, DataFrame]) -> DataFrame:
    """Build a wide table of power, heat rate, gas rate and maximum IAQ value per building and hour."""
    slice_length = slice_for(*tables.values())
    # When slices align with hour boundaries, adding the slice key leaves the groups unchanged and avoids a shuffle.
    series_keys = TYPED_POINT_KEY if slice_length % HOUR else (*TYPED_POINT_KEY, SLICE)
    hourly_stats = (
        signal_samples(tables, slice_length)
        .groupBy(*series_keys, hour_start(TIME_COL).alias("hour_start"))
        .agg(avg("value").alias("mean"), F.max("value").alias("max"))
    )
    sensor_type = col("sensor_type")
    rate_sensors = {"power_w": GEMS, "heat_rate": HEAT, "gas_rate": GAS}
    return hourly_stats.groupBy(BUILDING_COL, "hour_start").agg(
        *(
            F.sum(when(sensor_type == sensor.name, col("mean"))).alias(name)
            for name, sensor in rate_sensors.items()
        ),
        F.max(when(sensor_type == IAQ.name, col("max"))).alias("iaq_max"),
        count("*").alias("points"),
    )
