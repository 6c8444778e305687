"""Baseline estimation and level shift detection for electricity meters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    element_at,
    explode,
    inline,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
)

from wattloom.analytics.demand import get_power_samples
from wattloom.functions.times import utc_day
from wattloom.operators.skew import SALT, salt_rows_bounded, key_sizes
from wattloom.sensors import POINT_KEY, TIME_COL
from wattloom.session import materialize

# Prevents floating-point error from deciding a comparison that is a tie in exact arithmetic.
_TIE_TOLERANCE = 1e-12
_SUMMARY_SCHEMA = "tails array<double>, count long, mean double, squares double, least double, greatest double"
_CLIP_STATE_SCHEMA = "kept long, rounds int, mean_w double, stddev_w double, least double, greatest double, is_final boolean"


def clipped_baseline(
    gems: DataFrame,
    sigmas: float = 3,
    min_samples: int = 30,
    samples_per_task: int = 250_000,
    tail: int = 512,
) -> DataFrame:
    """Return the mean and standard deviation of each meter's power after sigma clipping to convergence.

    The retained values always form a contiguous range, so each salted bucket of about ``samples_per_task``
    samples is summarised as its ``tail`` smallest and largest values plus the moments of the rest. This is
    enough to clip exactly until the bounds move past a bucket's tails, at which point the buckets are
    filtered and summarised again. Neither size affects the result.
    """
    if sigmas < 1:
        raise ValueError(
            "a limit below one standard deviation could discard every sample"
        )
    sigma_limit = sigmas * (1 + _TIE_TOLERANCE)

    @arrow_udf(_SUMMARY_SCHEMA)
    def summarise_buckets(buckets: pa.Array) -> pa.Array:
        return pa.array(
            [_summarise_values(bucket.values.to_numpy(), tail) for bucket in buckets]
        )

    @arrow_udf(_CLIP_STATE_SCHEMA)
    def clip_outliers(meter_summaries: pa.Array) -> pa.Array:
        return pa.array(
            [
                _sigma_clip(summaries, sigma_limit)
                for summaries in meter_summaries.to_pylist()
            ]
        )

    buckets_df = salt_rows_bounded(
        get_power_samples(gems),
        POINT_KEY,
        [TIME_COL],
        key_sizes(gems, POINT_KEY),
        samples_per_task,
    )
    buckets_df = buckets_df.groupBy(*POINT_KEY, SALT).agg(
        sort_array(collect_list("value")).alias("values")
    )
    buckets_df = buckets_df.withColumns({"samples": size("values"), "rounds": lit(0)})
    converged_dfs = []
    while True:
        buckets_df = materialize(buckets_df, "power-shares")
        meters_df = buckets_df.withColumn(
            "summary", summarise_buckets("values")
        ).groupBy(*POINT_KEY, "rounds")
        list_aggs = (
            sort_array(collect_list(name)).alias(name) for name in (SALT, "summary")
        )
        meters_df = meters_df.agg(F.sum("samples").alias("samples"), *list_aggs).where(
            col("samples") >= min_samples
        )
        clip_state = inline(array(clip_outliers("summary")))
        meters_df = meters_df.select(
            *POINT_KEY, SALT, "samples", col("rounds").alias("earlier"), clip_state
        )
        meters_df = materialize(
            meters_df.withColumn("rounds", col("earlier") + col("rounds")), "clipped"
        )
        converged_dfs.append(
            meters_df.where("is_final").select(
                *POINT_KEY, "samples", "kept", "rounds", "mean_w", "stddev_w"
            )
        )
        pending_df = (
            meters_df.where("NOT is_final")
            .withColumn(SALT, explode(SALT))
            .drop("samples")
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
        min_value, max_value, mean, stddev = map(
            col, ("least", "greatest", "mean_w", "stddev_w")
        )
        inliers = F.filter(
            "values",
            lambda v: v.between(min_value, max_value)
            & (F.abs(v - mean) <= sigma_limit * stddev),
        )
        buckets_df = buckets_df.drop("rounds").join(pending_df, [*POINT_KEY, SALT])
        buckets_df = buckets_df.select(
            *POINT_KEY, SALT, inliers.alias("values"), "samples", "rounds"
        )


def _summarise_values(values: np.ndarray, tail: int) -> dict:
    """Summarise sorted ``values`` as their two tails plus the moments, minimum and maximum of the rest."""
    middle = values[tail : max(tail, len(values) - tail)]
    mean = middle.mean() if len(middle) else 0.0
    return {
        "tails": np.concatenate([values[:tail], values[tail + len(middle) :]]),
        "count": len(middle),
        "mean": mean,
        "squares": ((middle - mean) ** 2).sum(),
        "least": middle.min(initial=math.inf),
        "greatest": middle.max(initial=-math.inf),
    }


def _sigma_clip(summaries: Sequence[dict], sigma_limit: float) -> dict:
    """Clip until convergence, or until an iteration reaches past the tails and must be applied to the full buckets."""
    tails = np.concatenate([summary["tails"] for summary in summaries])
    counts, means, sums_of_squares, minima, maxima = (
        np.array([summary[name] for summary in summaries])
        for name in ("count", "mean", "squares", "least", "greatest")
    )
    iterations = 0
    while True:
        inlier_count = len(tails) + counts.sum()
        mean = (tails.sum() + counts @ means) / inlier_count
        stddev = math.sqrt(
            (
                ((tails - mean) ** 2).sum()
                + sums_of_squares.sum()
                + counts @ (means - mean) ** 2
            )
            / inlier_count
        )
        min_value = tails.min(initial=minima.min())
        max_value = tails.max(initial=maxima.max())
        has_converged = not (
            min_value < max_value
            and max(mean - min_value, max_value - mean) > sigma_limit * stddev
        )
        iterations += not has_converged
        if (
            has_converged
            or max(mean - minima.min(), maxima.max() - mean) > sigma_limit * stddev
        ):
            stats = {
                "kept": inlier_count,
                "rounds": np.int32(iterations),
                "mean_w": mean,
                "stddev_w": stddev,
            }
            return stats | {
                "least": min_value,
                "greatest": max_value,
                "is_final": has_converged,
            }
        tails = tails[np.abs(tails - mean) <= sigma_limit * stddev]


def detect_level_shifts(
    gems: DataFrame, min_daily_samples: int = 12, min_days: int = 3
) -> DataFrame:
    """Split each meter's daily mean load into stable periods using binary segmentation.

    A change point must leave at least ``min_days`` on each side and more than halve the squared error.
    Spark first aggregates the samples to one mean per calendar day, so the search only sees those means.
    """

    def find_change_point(means: np.ndarray) -> int | None:
        deviations = means - means.mean()
        left_sizes = np.arange(min_days, len(means) - min_days + 1)
        squared_error = (deviations**2).sum()
        if not len(left_sizes) or squared_error <= 1e-6:
            return None
        gains = (
            deviations.cumsum()[left_sizes - 1] ** 2
            * len(means)
            / (left_sizes * (len(means) - left_sizes))
        )
        best_index = int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE)))
        return (
            int(left_sizes[best_index])
            if gains[best_index] > squared_error / 2 * (1 + _TIE_TOLERANCE)
            else None
        )

    def find_segment_bounds(means: np.ndarray) -> list[int]:
        bounds = [0, len(means)]
        pending_segments = [(0, len(means))]
        while pending_segments:
            start, end = pending_segments.pop()
            if change_point := find_change_point(means[start:end]):
                bounds.append(start + change_point)
                pending_segments += [
                    (start, start + change_point),
                    (start + change_point, end),
                ]
        return sorted(bounds)

    @pandas_udf("array<int>")
    def segment_series(series: pd.Series) -> pd.Series:
        return series.map(find_segment_bounds)

    daily_df = (
        get_power_samples(gems)
        .groupBy(*POINT_KEY, utc_day(TIME_COL).alias("day"))
        .agg(avg("value").alias("mean"), count("*").alias("samples"))
    )
    series_df = daily_df.where(col("samples") >= min_daily_samples).groupBy(*POINT_KEY)
    series_df = series_df.agg(
        sort_array(collect_list(struct("day", "mean"))).alias("series")
    )
    bounds = col("bounds")
    segments = transform(
        F.slice(bounds, 2, size(bounds) - 1),
        lambda end, index: F.slice("series", bounds[index] + 1, end - bounds[index]),
    )
    period = col("period")
    total = aggregate(period["mean"], lit(0.0), lambda acc, mean: acc + mean)
    return (
        series_df.withColumn("bounds", segment_series("series.mean"))
        .select(*POINT_KEY, explode(segments).alias("period"))
        .select(
            *POINT_KEY,
            period[0]["day"].alias("first_day"),
            element_at(period, -1)["day"].alias("last_day"),
            size(period).alias("days"),
            (total / size(period)).alias("mean_w"),
        )
    )
