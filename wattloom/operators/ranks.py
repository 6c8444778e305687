"""Skew-tolerant row numbering per key, including hot keys that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wattloom.operators.skew import find_hot_keys, key_sizes
from wattloom.session import materialize, materialize_with_count

RANK = "rank"
ROWS_PER_TASK = 2_000_000


def apply_with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a zero-based ``rank`` within each key, sorted by ``order`` with nulls first, then apply ``transform``.

    A regular key is sorted in one task, so ``transform`` can group by it without another shuffle. Hot keys (more than
    ``rows_per_task`` rows) are range-partitioned, sorted in parallel and passed to ``transform`` in a separate call.
    """
    keys = list(keys)
    hot_keys, hot_key_count = materialize_with_count(
        find_hot_keys(key_sizes(df, keys), rows_per_task).select(keys), "crowded"
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long") - 1
    if not hot_key_count:
        return transform(df.withColumn(RANK, rank))
    regular_df, hot_df = (
        df.join(broadcast(hot_keys), keys, how) for how in ("left_anti", "left_semi")
    )
    return transform(regular_df.withColumn(RANK, rank)).unionByName(
        transform(_rank_by_range_partition(hot_df, keys, order))
    )


def _rank_by_range_partition(
    df: DataFrame, keys: list[str], order: Sequence[str]
) -> DataFrame:
    """Number rows within each range partition, then add per-key, per-partition offsets, which are few enough to broadcast."""
    # Break ties by source partition ID so that even exact duplicates are spread across range partitions.
    sort_cols = [*keys, *order, "_origin"]
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_cols
    )
    position_cols = {
        "_range": spark_partition_id(),
        RANK: monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the rows to ensure both reads below see the same partitioning.
    numbered_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
        .drop("_origin"),
        "ranges",
    )

    partition_stats = numbered_df.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.min(RANK).alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_rows")
    offsets = partition_stats.select(
        *keys, "_range", (preceding_count - col("_first")).alias("_shift")
    )
    joined_df = numbered_df.join(broadcast(offsets), [*keys, "_range"])
    return joined_df.withColumn(RANK, col(RANK) + col("_shift")).drop(
        "_range", "_shift"
    )
