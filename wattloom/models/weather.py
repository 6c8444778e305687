"""Regression of heat demand on ambient temperature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    first,
    sqrt,
    try_divide,
    var_pop,
)

from wattloom.functions.columns import has_variation
from wattloom.operators.series import hourly_means, deduplicated_samples
from wattloom.sensors import BUILDING_COL, POINT_KEY


def fit_heat_signature(
    heat: DataFrame, gas: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Fit a least-squares line of each heat meter's hourly demand against its building's ambient temperature.

    The gas meters' ``temp`` serves as the ambient temperature. The RMSE is computed directly from the
    residuals, because a difference of variances would lose floating-point precision for a close fit.
    """
    ambient_df = hourly_means(
        deduplicated_samples(gas, "temp"), [BUILDING_COL]
    ).withColumnRenamed("value", "x")
    hourly_df = (
        hourly_means(deduplicated_samples(heat, "instant_heat"))
        .withColumnRenamed("value", "y")
        .join(ambient_df, [BUILDING_COL, "hour_start"])
    )

    meter_window = Window.partitionBy(*POINT_KEY)
    slope = col("slope")
    intercept = col("intercept")
    fitted_df = hourly_df.withColumn(
        "slope",
        try_divide(
            covar_pop("x", "y").over(meter_window), var_pop("x").over(meter_window)
        ),
    )
    fitted_df = fitted_df.withColumn(
        "intercept", avg("y").over(meter_window) - slope * avg("x").over(meter_window)
    )
    residual = col("y") - intercept - slope * col("x")
    return (
        fitted_df.groupBy(*POINT_KEY)
        .agg(
            count("*").alias("hours"),
            first(slope).alias("slope"),
            first(intercept).alias("intercept"),
            sqrt(avg(residual * residual)).alias("rmse"),
            has_variation("x").alias("weather_varies"),
        )
        .filter((col("hours") >= min_hours) & col("weather_varies"))
        .drop("weather_varies")
    )
