"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, explode, last, struct, when

from wattloom.functions.times import micros_between, period_number
from wattloom.operators.skew import (
    ROWS_PER_SHARE,
    SALT,
    replicate_for_salts,
    find_hot_keys,
    salt_rows,
    key_sizes,
)
from wattloom.sensors import TIME_COL

_SLICE = "_slice"


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    rows_per_bucket: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Add ``match`` to each left row: the latest right row with the same ``keys``, at most ``tolerance`` older.

    ``right_df`` must have one row per key and timestamp; ``match`` is a struct of its non-key columns, or null.
    To avoid a range join, both sides are unioned and sorted within time slices of length ``tolerance``, with
    each right row also replicated into the next slice. Skewed slices are salted across several tasks.
    """
    partition_cols = [*keys, _SLICE]
    slice_number = period_number(TIME_COL, tolerance)
    probe_df = left_df.filter(col(TIME_COL).isNotNull()).withColumn(
        _SLICE, slice_number
    )
    hot_keys = find_hot_keys(key_sizes(probe_df, partition_cols), rows_per_bucket)
    probe_df = salt_rows(probe_df, partition_cols, [], hot_keys)

    match = struct(*(name for name in right_df.columns if name not in keys)).alias(
        "match"
    )
    current_and_next_slice = explode(array(slice_number, slice_number + 1)).alias(
        _SLICE
    )
    candidates_df = replicate_for_salts(
        right_df.select(*keys, TIME_COL, match, current_and_next_slice),
        partition_cols,
        hot_keys,
    )

    window = (
        Window.partitionBy(*partition_cols, SALT)
        .orderBy(TIME_COL, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_tolerance = micros_between(col("match")[TIME_COL], TIME_COL) <= tolerance
    matched_df = (
        probe_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("_is_probe", col("match").isNull())
        .withColumn("match", last("match", ignorenulls=True).over(window))
        .filter("_is_probe")
        .select(
            *left_df.columns, when(is_within_tolerance, col("match")).alias("match")
        )
    )
    return matched_df.unionByName(
        left_df.filter(col(TIME_COL).isNull()), allowMissingColumns=True
    )
