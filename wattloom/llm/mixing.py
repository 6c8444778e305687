"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame operations.

The mixture is a sequence of slots, each holding one block of words. Slot ``i`` maps to the point
``(i + 1) * phi`` modulo 1 and is assigned to the source whose cumulative weight interval contains that point.
The points are spread so evenly that any range of slots matches each source's share to within a few blocks.
A source's ``k``-th slot gets the ``k``-th block of its documents, which are reshuffled every epoch. Its last
block is truncated at its target, and its later slots stay empty while the other sources finish.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wattloom.functions.times import floor_div
from wattloom.llm.ordering import with_range_partition_id, with_prefix_sum
from wattloom.llm.words import WORD_PATTERN
from wattloom.operators.skew import find_hot_keys, first_per_key, salted_join
from wattloom.session import materialize

# Use a decimal: at high slot numbers, a double is too imprecise to hit a small source's interval.
_GOLDEN_RATIO = round((Decimal(5).sqrt() - 1) / 2, 24)
_FEWEST_CELLS, _MOST_CELLS = 1 << 12, 1 << 20


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default`` for unlisted and null sources."""
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    return array(*map(lit, weights))[(col("source_number") % len(weights)).cast("int")]


@dataclass(frozen=True)
class SourceMixture:
    """The result of ``mix_sources``.

    ``sizes`` holds each document's source and word count, and ``sources`` each source's size and target.
    ``spans`` is the mixture itself: each row assigns ``length`` words of ``doc_id``, beginning at word
    ``start``, to a ``slot`` for the given ``epoch``.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's size, its source's size and target, and the words ``taken`` across all epochs."""
        word_counts = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        documents = (
            _join_source_stats(self.sizes, self.sources)
            .join(word_counts, "doc_id", "left")
            .fillna({"taken": 0})
        )
        return documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def scheduled(self, documents: DataFrame) -> DataFrame:
        """Return the first ``slot``, ``epoch`` and ``row`` of each document repetition that is at least half sampled.

        Only the last document of a source can be partially sampled. Each partition is sorted in schedule order.
        """
        samples = self.spans.groupBy("doc_id", "epoch").agg(
            F.min("slot").alias("slot"), F.sum("length").alias("taken")
        )
        samples = samples.join(self.sizes, "doc_id").filter(
            2 * col("taken") >= col("size")
        )
        versioned_df = documents.select(
            "doc_id", _content_hash().alias("version"), struct("*").alias("row")
        )
        sampled_df = first_per_key(versioned_df, ["doc_id"], ["version"]).join(
            samples, "doc_id"
        )
        return sampled_df.sortWithinPartitions("slot", "doc_id").select(
            "slot", "epoch", "row"
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the ``scheduled`` rows with only the original columns of ``documents``."""
        return self.scheduled(documents).select("row.*")


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> SourceMixture:
    """Mix ``documents``, allocating ``budget`` times the total word count across sources by ``weight``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. Blocks have ``block_words`` words, and every source, however small, meets its target to the
    nearest word. The result is deterministic for given rows and ``seed``; empty input gives an empty mixture.

    Words are separated by ASCII whitespace. A null or empty text has size 0 and is never sampled. Null is a valid
    source, and a null, NaN or negative weight counts as 0. Rows are deduplicated on ``doc_id``, with a content
    hash as the tiebreaker; rows with a null id are dropped, and other columns are ignored. Any number of sources
    and heavy skew are supported: no single task sorts all sources or all documents of one source.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        struct(
            _content_hash().alias("version"), "source", word_count.alias("size")
        ).alias("row"),
    )
    doc_sizes = (
        doc_sizes.groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "row.source", "row.size")
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")

    sources = _weighted_sources(doc_sizes, weight)
    n_sources, n_documents, n_words = sources.agg(
        count("*"), F.sum("documents"), F.sum("source_size")
    ).first()
    cap = col("source_size") * max_epochs
    level = _solve_water_filling_level(sources, cap, budget * (n_words or 0))
    sources = sources.withColumn(
        "target", least(cap.cast("double"), level * col("weight"))
    )

    slots = _schedule_slots(sources, n_sources, block_words)
    blocks = _split_into_blocks(
        _join_source_stats(doc_sizes, sources),
        block_words,
        max_epochs,
        math.isqrt(n_documents or 0) + 1,
        seed,
    )
    spans = slots.join(blocks, ["source_number", "block"]).select(
        "slot", "doc_id", "epoch", "start", "length"
    )
    return SourceMixture(doc_sizes, sources, spans)


def _content_hash() -> Column:
    return xxhash64("source", "text")


def _target_words() -> Column:
    return F.round("target").cast("long")


def _join_source_stats(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each document to its source's statistics, salting sources with many documents to handle skew."""
    join_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    keyed_sources = sources.withColumn("name", join_key).drop("source")
    hot_keys = find_hot_keys(
        keyed_sources.select("name", col("documents").alias("size"))
    )
    return salted_join(
        doc_sizes.withColumn("name", join_key),
        keyed_sources,
        ["name"],
        ["doc_id"],
        crowded=hot_keys,
    ).drop("name")


def _weighted_sources(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    """Return each source's size, ``source_number``, ``weight`` and ``range`` (its range partition id by name)."""
    sort_order = [asc_nulls_last("source")]
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    totals = with_range_partition_id(totals, sort_order, "range")
    numbered_df = with_prefix_sum(
        totals, [], col("range"), sort_order, lit(1), "source_number"
    )
    clamped_weight = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    return materialize(numbered_df.withColumn("weight", clamped_weight), "sources")


def _solve_water_filling_level(sources: DataFrame, cap: Column, words: float) -> float:
    """Solve for the words per unit weight that allocate all ``words``, or as many as each source's ``cap`` allows.

    Each iteration redistributes the budget left by capped sources among the uncapped ones. This is Newton's
    method on a concave function, so the level never decreases and converges in a few iterations.
    """
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= level * col("weight")
        uncapped_weight_sum = F.sum(
            when(~is_capped, col("weight").cast("decimal(38,18)"))
        )
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), F.sum(when(is_capped, cap)), uncapped_weight_sum
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (words - (capped_words or 0)) / float(uncapped_weight))
        prev_n_capped = n_capped


def _schedule_slots(sources: DataFrame, n_sources: int, block_words: int) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` and a ``block``, its rank among that source's slots."""
    source_blocks = floor_div(_target_words() + block_words - 1, block_words)
    block_offset = col("before")
    n_blocks = sources.agg(F.sum(source_blocks)).first()[0] or 0
    intervals = with_prefix_sum(
        sources.filter(source_blocks > 0),
        [],
        col("range"),
        ["source_number"],
        source_blocks,
        "before",
    )
    intervals = intervals.withColumns(
        {
            "low": block_offset / n_blocks,
            "high": (block_offset + source_blocks) / n_blocks,
        }
    )
    # Gaps between n golden-ratio points are below 2 / n, so doubling the slots covers every source's blocks.
    n_slots = 2 * n_blocks

    # Bin the unit interval into cells to turn the point-in-interval range join into an equi-join.
    n_cells = min(max(n_sources, _FEWEST_CELLS), _MOST_CELLS)
    cells = sequence(floor(col("low") * n_cells), floor(col("high") * n_cells))
    intervals = intervals.select(
        "source_number", "low", "high", explode(cells).alias("cell")
    )
    point = ((col("id") + 1).cast("decimal(13,0)") * _GOLDEN_RATIO % 1).cast("double")
    points = sources.sparkSession.range(n_slots).select(
        col("id").alias("slot"),
        point.alias("point"),
        floor(point * n_cells).alias("cell"),
    )
    slots = points.join(materialize(intervals, "stretches"), "cell").filter(
        "low <= point AND point < high"
    )
    bucket = floor(col("slot") / (math.isqrt(n_slots) + 1))
    return with_prefix_sum(
        slots.select("slot", "source_number"),
        ["source_number"],
        bucket,
        ["slot"],
        lit(1),
        "block",
    )


def _split_into_blocks(
    doc_sizes: DataFrame, block_words: int, max_epochs: int, n_buckets: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled documents across epochs and split them into fixed-size blocks."""
    size = col("size")
    epoch = col("epoch")
    limit = col("limit")
    n_epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs)).cast(
        "int"
    )
    repeated_df = (
        doc_sizes.withColumn("limit", _target_words())
        .filter((size > 0) & (limit > 0))
        .select(
            "doc_id",
            "source_number",
            "size",
            "limit",
            explode(sequence(lit(0), n_epochs - 1)).alias("epoch"),
        )
    )
    shuffle_key = xxhash64(lit(seed), epoch, "doc_id")
    bucket = epoch.cast("long") * n_buckets + pmod(shuffle_key, lit(n_buckets))
    positioned_df = with_prefix_sum(
        repeated_df,
        ["source_number"],
        bucket,
        [shuffle_key, "doc_id"],
        size,
        "position",
    )

    position = col("position")
    block = col("block")
    doc_end = least(position + size, limit)
    overlapping_blocks = sequence(
        floor_div(position, block_words), floor_div(doc_end - 1, block_words)
    )
    span_start = greatest(position, block * block_words)
    span_end = least(doc_end, (block + 1) * block_words)
    return (
        positioned_df.filter(position < limit)
        .withColumn("block", explode(overlapping_blocks))
        .select(
            "source_number",
            "block",
            "doc_id",
            "epoch",
            (span_start - position).alias("start"),
            (span_end - span_start).alias("length"),
        )
    )
