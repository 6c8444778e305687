"""Prefix sums over groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from wattloom.session import materialize


def with_range_partition_id(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``output_col``.

    Use it as the bucket for ``with_prefix_sum`` when the sort key has no natural buckets, as with strings.
    Range boundaries are sampled, so the result is materialized to keep the ids stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(output_col, spark_partition_id()),
        "ranges",
    )


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows with the same non-null ``keys``.

    Rows are ordered by ``bucket``, then by ``order``. Each bucket of a key is sorted within one task, and only
    the bucket totals are summed sequentially, so choose buckets small enough for a task. ``df`` is
    read twice.
    """
    bucket_col = f"{output_col}_section"
    offset_col = f"{output_col}_base"
    df = df.withColumn(bucket_col, bucket)
    partition_cols = [*keys, bucket_col]
    bucket_totals = df.groupBy(*partition_cols).agg(F.sum(value).alias(offset_col))
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = bucket_totals.withColumn(
        offset_col, coalesce(F.sum(offset_col).over(preceding_buckets), lit(0))
    )
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = df.withColumn(
        output_col, coalesce(F.sum(value).over(preceding_rows), lit(0))
    )
    return (
        local_sums.join(bucket_offsets, partition_cols)
        .withColumn(output_col, col(output_col) + col(offset_col))
        .drop(bucket_col, offset_col)
    )
