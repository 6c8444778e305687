"""Skew-resistant joins and rankings for data where one key holds a large fraction of all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from wattloom.folders import is_remote
from wattloom.functions.times import utc_day
from wattloom.sensors import TIME_COL
from wattloom.session import materialize

SALTS = 32
SALT = "_salt"
ROWS_PER_SHARE = 200_000
ROWS_PER_TASK = 400_000
# Maximum Bloom filter size in 64-bit words, and the hash shifts that select the three bits a key sets in its word.
_FILTER_WORDS = 1 << 19
_FILTER_SHIFTS = (40, 46, 52)


def hash_salt(*salt_cols: Column | str, salts: Column | int = SALTS) -> Column:
    """Return a salt in ``[0, salts)`` that depends only on row content, so it is deterministic across task retries."""
    return pmod(xxhash64(*salt_cols), lit(salts)).cast("int")


def key_sizes(rows: DataFrame, keys: Sequence[str], above: int = 0) -> DataFrame:
    """Return the keys that have more than ``above`` rows, with their row count as ``size``."""
    return (
        rows.groupBy(*keys).agg(F.count("*").alias("size")).filter(col("size") > above)
    )


def find_hot_keys(
    key_counts: DataFrame, rows_per_share: int = ROWS_PER_SHARE, most: int = 100_000
) -> DataFrame:
    """Return the keys with more than ``rows_per_share`` rows and the number of salt buckets (``shares``) for each.

    ``key_counts`` is the output of ``key_sizes``. Only the ``most`` largest keys are returned, which makes
    the result safe to broadcast; any key cut off by that limit has less than ``1 / most`` of the rows.
    """
    size = col("size")
    keys = key_counts.drop("size").columns
    hot_keys = (
        key_counts.filter(size > rows_per_share).orderBy(size.desc(), *keys).limit(most)
    )
    num_salts = ceil(size / rows_per_share).cast("int")
    return broadcast(hot_keys.select(*keys, num_salts.alias("shares")))


def salt_rows(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    crowded: DataFrame | None,
) -> DataFrame:
    """Add a ``SALT`` column that assigns each row to one of its key's salt buckets by hashing ``salt_cols``.

    Exact duplicates cannot be spread by content. Pass an empty ``salt_cols`` to salt by source
    partition ID instead, which is deterministic for rows read from files.
    """
    if not salt_cols:
        with_partition_id = rows.withColumn("_origin", spark_partition_id())
        return salt_rows(with_partition_id, keys, ["_origin"], crowded).drop("_origin")
    return (
        _with_salt_counts(rows, keys, crowded)
        .withColumn(SALT, hash_salt(*salt_cols, salts=col("shares")))
        .drop("shares")
    )


def salt_rows_bounded(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    key_counts: DataFrame,
    rows_per_share: int,
) -> DataFrame:
    """Like ``salt_rows``, but split every key in ``key_counts`` into buckets of about ``rows_per_share`` rows.

    ``key_counts`` is the output of ``key_sizes``. There is no limit on the number of hot keys.
    """
    hot_keys = materialize(
        key_counts.filter(col("size") > rows_per_share), "large-keys"
    )
    num_salts = coalesce(ceil(col("size") / rows_per_share), lit(1))
    return (
        salted_join(rows, hot_keys, keys, salt_cols, "left")
        .withColumn(SALT, hash_salt(*salt_cols, salts=num_salts))
        .drop("size")
    )


def replicate_for_salts(
    table: DataFrame, keys: Sequence[str], crowded: DataFrame | None
) -> DataFrame:
    """Replicate each row once per salt value of its key; the counterpart of ``salt_rows``."""
    salt_values = explode(sequence(lit(0), col("shares") - 1))
    return (
        _with_salt_counts(table, keys, crowded)
        .withColumn(SALT, salt_values)
        .drop("shares")
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` with a much smaller ``table`` that may still be too large to broadcast.

    By default every join key is split into a fixed number of salt buckets. If the table's rows are too wide
    to replicate that many times, pass the output of ``find_hot_keys`` as ``crowded`` to salt only those keys.
    """
    return (
        salt_rows(rows, keys, salt_cols, crowded)
        .join(replicate_for_salts(table, keys, crowded), [*keys, SALT], how)
        .drop(SALT)
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, with about ``ROWS_PER_TASK`` per task and at least one task per core.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed for sorting and grouping,
    and cannot exceed the session's shuffle partition count.
    """
    spark = rows.sparkSession
    cores = 1 if is_remote(spark) else spark.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(row_count / ROWS_PER_TASK)), *keys)


def bloom_prefilter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``lookup_df``, plus some false positives, without shuffling ``rows``.

    Only a Bloom filter of bounded size is broadcast. With a few million keys, its false positive rate is about 1%.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _FILTER_SHIFTS
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bloom_filter = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    return rows.join(
        bloom_filter,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bitmask) == bitmask),
        "left_semi",
    )


def filter_to_matching_days(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Filter a large ``history`` to the days that occur in ``recent``, without shuffling ``history``.

    Years have four digits, so the number of distinct days is bounded and safe to broadcast.
    """
    days = recent.select(utc_day(TIME_COL).alias("_day")).distinct()
    return history.join(broadcast(days), utc_day(TIME_COL) == col("_day"), "left_semi")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark applies the limit in every task before the shuffle, so only a few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[str], crowded: DataFrame | None
) -> DataFrame:
    if crowded is None:
        return rows.withColumn("shares", lit(SALTS))
    return rows.join(crowded, list(keys), "left").withColumn(
        "shares", coalesce("shares", lit(1))
    )
