"""Infer building occupancy to estimate the energy used during unoccupied hours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    percentile,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType

from wattloom.analytics.demand import get_power_samples
from wattloom.operators.series import hourly_means, deduplicated_samples
from wattloom.sensors import BUILDING_COL, POINT_KEY

# Air-quality points do not state what they measure, but only CO2 in ppm has a baseline in this range.
_CO2_BASELINE_RANGE = (300, 1500)
# Smaller swings are treated as noise. CO2 is in ppm; power is a fraction of the meter's peak level.
_MIN_CO2_SWING = 150
_MIN_POWER_SWING = 0.3
# Caps on the log-odds contributions of CO2 and power, so that lights left on cannot outweigh low CO2.
_MAX_EVIDENCE = (6.0, 3.0)
_MIN_SPREAD = 0.1
_EM_STEPS = 25


def infer_occupancy(iaq: DataFrame, gems: DataFrame) -> DataFrame:
    """Return the occupancy probability per building and hour, and the energy consumed if unoccupied.

    CO2 and power are each normalised to an activity between 0 (the point's baseline) and 1 (its
    peak level). A two-component mixture model, unoccupied and occupied, is then fitted to each
    building's hourly data. ``empty_wh`` is the energy consumed in an unoccupied hour, and
    ``avoidable_wh`` is the portion above the meters' baseline load.
    """
    value = col("value")
    baseline = col("resting")
    peak = col("busy")
    co2_df = _with_activity_levels(
        hourly_means(deduplicated_samples(iaq, "value").where(value > 0))
    ).where(baseline.between(*_CO2_BASELINE_RANGE))
    co2_df = co2_df.groupBy(BUILDING_COL, "hour_start").agg(
        avg(
            _clip_to_unit_interval(
                (value - baseline) / greatest(peak - baseline, lit(_MIN_CO2_SWING))
            )
        ).alias("air_activity")
    )
    # Exclude exporting meters (negative baseline): they track solar generation rather than occupancy.
    excess, swing = (
        when(baseline >= 0, amount)
        for amount in (
            value - baseline,
            greatest(peak - baseline, _MIN_POWER_SWING * peak),
        )
    )
    power_df = (
        _with_activity_levels(hourly_means(get_power_samples(gems)))
        .groupBy(BUILDING_COL, "hour_start")
        .agg(
            _clip_to_unit_interval(try_divide(F.sum(excess), F.sum(swing))).alias(
                "power_activity"
            ),
            F.sum(value).alias("power_w"),
            F.sum(greatest(excess, lit(0.0))).alias("excess_w"),
        )
    )
    hourly_df = co2_df.join(power_df, [BUILDING_COL, "hour_start"], "full")

    def add_probability(building_pdf: pd.DataFrame) -> pd.DataFrame:
        return building_pdf.assign(
            probability=_occupied_probability(
                building_pdf[["air_activity", "power_activity"]].to_numpy(float)
            )
        )

    # Each group has one row per calendar hour. Pass timestamps as epoch microseconds to avoid time zone conversion.
    hourly_df = hourly_df.withColumn("hour_start", unix_micros("hour_start"))
    inferred_df = hourly_df.groupBy(BUILDING_COL).applyInPandas(
        add_probability, hourly_df.schema.toNullable().add("probability", DoubleType())
    )
    is_occupied = col("probability") >= 0.5

    def zero_if_occupied(amount: Column) -> Column:
        return when(
            col("power_w").isNotNull(),
            when(is_occupied, 0.0).when(~is_occupied, amount),
        )

    return inferred_df.select(
        BUILDING_COL,
        timestamp_micros("hour_start").alias("hour_start"),
        is_occupied.alias("occupied"),
        "probability",
        "air_activity",
        "power_activity",
        "power_w",
        zero_if_occupied(greatest("power_w", lit(0.0))).alias("empty_wh"),
        zero_if_occupied(col("excess_w")).alias("avoidable_wh"),
    )


def _with_activity_levels(hourly_df: DataFrame) -> DataFrame:
    percentiles = percentile("value", [0.1, 0.9]).over(Window.partitionBy(*POINT_KEY))
    return hourly_df.withColumn("levels", percentiles).withColumns(
        {"resting": col("levels")[0], "busy": col("levels")[1]}
    )


def _clip_to_unit_interval(ratio: Column) -> Column:
    return when(ratio < 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)


def _occupied_probability(activity: np.ndarray) -> np.ndarray:
    """Fit a two-component Gaussian mixture by expectation-maximisation, ignoring missing activity values.

    Each component has one pseudo-observation at its ideal level (0 or 1) and a bounded mean, so that
    the noise of a building that is always unoccupied is not split into two components.
    """
    observed = np.isfinite(activity)
    values = np.nan_to_num(activity)
    posterior = np.where(observed, values, 0).sum(axis=1) / np.maximum(
        observed.sum(axis=1), 1
    )
    for _ in range(_EM_STEPS):
        occupied_weights = posterior[:, None] * observed
        empty_weights = (1 - posterior[:, None]) * observed
        occupied_mean = np.maximum(
            ((occupied_weights * values).sum(axis=0) + 1)
            / (occupied_weights.sum(axis=0) + 1),
            0.6,
        )
        empty_mean = np.minimum(
            (empty_weights * values).sum(axis=0) / (empty_weights.sum(axis=0) + 1), 0.3
        )
        sum_of_squares = (
            occupied_weights * (values - occupied_mean) ** 2
            + empty_weights * (values - empty_mean) ** 2
        ).sum(axis=0)
        variance = np.maximum(
            sum_of_squares / np.maximum(observed.sum(axis=0), 1), _MIN_SPREAD**2
        )
        log_likelihood_ratio = np.clip(
            (occupied_mean - empty_mean)
            * (values - (occupied_mean + empty_mean) / 2)
            / variance,
            np.negative(_MAX_EVIDENCE),
            _MAX_EVIDENCE,
        )
        prior = np.clip(posterior.mean(), 0.15, 0.85)
        posterior = 1 / (
            1
            + (1 - prior)
            / prior
            * np.exp(-(log_likelihood_ratio * observed).sum(axis=1))
        )
    return np.where(observed.any(axis=1), posterior, np.nan)
