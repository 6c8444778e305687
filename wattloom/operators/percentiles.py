"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    floor,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight_col: str | None = None,
    interpolate: bool = True,
    leading_bits: Sequence[int] = (10, 30),
) -> DataFrame:
    """Compute per-key percentiles and the ``total`` count of the integers in ``value_col``, weighted by ``weight_col``.

    ``fractions`` maps each output column to its percentile fraction. A percentile between two ranks is
    linearly interpolated, or takes the lower value if ``interpolate`` is false. Ranks are located by radix
    selection: first in a histogram of the values' ``leading_bits``, then in finer histograms restricted
    to the previously selected bucket. By default, no bucket of values below 2^50 exceeds a million entries.
    """
    bucket, total = col("bucket"), col("total")
    histogram = df.groupBy(*keys, col(value_col).alias("bucket")).agg(
        F.sum(weight_col or lit(1)).alias("weight")
    )
    finer_levels = []
    for bits in sorted(leading_bits, reverse=True):
        parent = _truncate_to_leading_bits(bucket, bits)
        finer_levels.append(histogram.withColumn("parent", parent))
        histogram = histogram.groupBy(*keys, parent.alias("bucket")).agg(
            F.sum("weight").alias("weight")
        )

    positions = {name: (total - 1) * fraction for name, fraction in fractions.items()}
    target_ranks = [
        struct(
            lit(name).alias("name"),
            lit(side).alias("side"),
            round_fn(position).alias("rank"),
        )
        for name, position in positions.items()
        for side, round_fn in enumerate((floor, ceil) if interpolate else (floor,))
    ]
    coarsest_level = histogram.withColumn(
        "total", F.sum("weight").over(Window.partitionBy(*keys))
    )
    target_buckets = _locate_rank_buckets(
        coarsest_level.select("*", inline(array(*target_ranks))), keys
    )
    for level in reversed(finer_levels):
        target_buckets = _locate_rank_buckets(
            level.join(
                target_buckets.withColumnRenamed("bucket", "parent"), [*keys, "parent"]
            ),
            keys,
        )

    def aggregate_percentile(name: str) -> Column:
        lower, upper = (
            agg_fn(when(col("name") == name, bucket)) for agg_fn in (F.min, F.max)
        )
        return (
            lower + (upper - lower) * (positions[name] - floor(positions[name]))
            if interpolate
            else lower
        ).alias(name)

    return target_buckets.groupBy(*keys, "total").agg(
        *map(aggregate_percentile, fractions)
    )


def _truncate_to_leading_bits(value: Column, bits: int) -> Column:
    """Round ``value`` down to its leading ``bits``, preserving sort order."""
    shift = greatest(length(F.bin(F.abs(value))) - bits, lit(0))
    return call_function("shiftleft", call_function("shiftright", value, shift), shift)


def _locate_rank_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target rank and make the rank relative to the start of that bucket."""
    cumulative_window = (
        Window.partitionBy(*keys, "name", "side")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank, weight = col("rank"), col("weight")
    relative_ranks = buckets.withColumn(
        "rank", rank - (F.sum("weight").over(cumulative_window) - weight)
    )
    return relative_ranks.filter((rank >= 0) & (rank < weight)).select(
        *keys, "total", "name", "side", "rank", "bucket"
    )
