"""Indoor air quality (IAQ) analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wattloom.analytics.demand import compute_building_demand
from wattloom.functions.columns import is_finite, evaluate_once, has_variation
from wattloom.functions.times import HOUR, add_micros
from wattloom.operators.as_of import as_of_join
from wattloom.operators.series import (
    hourly_means,
    find_label_runs,
    deduplicated_samples,
    slice_for,
    with_lag_lead,
    with_ewma,
    with_trailing_stats,
)
from wattloom.sensors import BUILDING_COL, POINT_KEY, TIME_COL

ALERT_ABOVE, CLEAR_BELOW = 1000, 800
# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def compute_rolling_exposure(iaq: DataFrame) -> DataFrame:
    """Compute the trailing 8-hour mean and maximum at each sample, matching the period used for exposure limits."""
    stats = with_trailing_stats(
        deduplicated_samples(iaq, "value"), POINT_KEY, 8 * HOUR, slice_for(iaq)
    )
    return stats.withColumnsRenamed(
        {"window_samples": "samples", "window_mean": "mean_8h", "window_max": "max_8h"}
    )


def compute_ema(iaq: DataFrame, half_life: int = HOUR) -> DataFrame:
    """Return each sample with the exponential moving average of its series."""
    return with_ewma(
        deduplicated_samples(iaq, "value"), POINT_KEY, half_life, slice_for(iaq)
    )


def detect_spikes(
    iaq: DataFrame, half_window: int = 3, n_sigmas: float = 5
) -> DataFrame:
    """Detect single-sample outliers using a Hampel filter with ``half_window`` samples on each side."""
    neighbour_offsets = {
        f"_near{offset + half_window}": ("value", offset)
        for offset in range(-half_window, half_window + 1)
        if offset
    }
    value = col("value")
    neighbours = [col(name) for name in neighbour_offsets]

    def array_median(values: Column) -> Column:
        return sort_array(values)[half_window]

    def build_window_stats(median: Column) -> Column:
        mad = array_median(
            array(*(F.abs(sample - median) for sample in (value, *neighbours)))
        )
        return struct(median.alias("median_value"), mad.alias("mad"))

    def is_outlier(stats: Column) -> Column:
        mad = stats["mad"]
        return (mad > 0) & (
            F.abs(value - stats["median_value"]) > n_sigmas * _MAD_TO_SIGMA * mad
        )

    window_stats = evaluate_once(
        array_median(array(value, *neighbours)), build_window_stats
    )
    is_spike = (
        neighbours[0].isNotNull()
        & neighbours[-1].isNotNull()
        & evaluate_once(window_stats, is_outlier)
    )
    spikes = with_lag_lead(
        deduplicated_samples(iaq, "value"),
        POINT_KEY,
        neighbour_offsets,
        is_spike,
        slice_for(iaq),
    )
    return spikes.select(*POINT_KEY, TIME_COL, value, inline(array(window_stats)))


def alerts(
    iaq: DataFrame, open_above: float = ALERT_ABOVE, close_below: float = CLEAR_BELOW
) -> DataFrame:
    """Return alert intervals with hysteresis: each opens above ``open_above`` and closes below ``close_below``."""
    value = col("value")
    is_open = when(value > open_above, True).when(value < close_below, False)
    return find_label_runs(
        deduplicated_samples(iaq, "value"),
        POINT_KEY,
        is_open,
        col("label"),
        slice_for(iaq),
    ).select(
        *POINT_KEY,
        col("started_at").alias("opened_at"),
        col("next_at").alias("closed_at"),
        "samples",
        col("highest").alias("peak_value"),
    )


def with_latest_heat(
    iaq: DataFrame, heat: DataFrame, tolerance: int = 2 * HOUR
) -> DataFrame:
    """As-of join each IAQ row to its building's latest supply temperature within ``tolerance``.

    Ties on timestamp are broken by the lowest point ID, then the highest temperature.
    """
    supply_temp = col("supply_temperature")
    preferred_reading = F.min(
        struct(
            col(POINT_KEY[1]).alias("point"), (-supply_temp).alias("order"), supply_temp
        )
    )
    building_temps = (
        heat.filter(col(TIME_COL).isNotNull() & is_finite(supply_temp))
        .groupBy(BUILDING_COL, TIME_COL)
        .agg(
            preferred_reading["point"].alias("point"),
            preferred_reading["supply_temperature"].alias("supply_temperature"),
        )
    )
    match = col("match")
    return as_of_join(iaq, building_temps, [BUILDING_COL], tolerance).select(
        *iaq.columns,
        match["point"].alias("heat_point_id"),
        match[TIME_COL].alias("heat_recorded_at"),
        "match.supply_temperature",
    )


def compute_power_correlation(
    iaq: DataFrame, gems: DataFrame, max_lag_hours: int = 3, min_pairs: int = 24
) -> DataFrame:
    """Correlate each point's hourly mean with its building's demand lagged by 0 to ``max_lag_hours`` hours."""
    demand = compute_building_demand(gems).withColumn(
        "lag_hours", explode(sequence(lit(0), lit(max_lag_hours)))
    )
    lagged_demand = demand.withColumn(
        "hour_start", add_micros("hour_start", col("lag_hours").cast("long") * HOUR)
    )
    pearson = try_divide(
        covar_pop("value", "demand"), stddev_pop("value") * stddev_pop("demand")
    )
    return (
        hourly_means(deduplicated_samples(iaq, "value"))
        .join(lagged_demand, [BUILDING_COL, "hour_start"])
        .groupBy(*POINT_KEY, "lag_hours")
        .agg(
            count("*").alias("pairs"),
            when(has_variation("value") & has_variation("demand"), pearson).alias(
                "correlation"
            ),
        )
        .filter(col("pairs") >= min_pairs)
    )
