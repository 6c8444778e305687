"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion variants (Zhang et al., 2013) as join keys."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    getbit,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wattloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    segment_positions,
    chunk_by_size,
)
from wattloom.llm.graph import label_components_by_min_node, local_connected_components
from wattloom.operators.skew import find_hot_keys, first_per_key, salted_join
from wattloom.session import materialize, materialize_with_count

SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 20
# Block pairs with at most this many candidate pairs are verified inside the join.
_SMALL_PAIR_COUNT = 64
_SEGMENT_KEYS = ["segment", "value"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer: the bits set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``shingle_words`` forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch_size = min(_SHINGLES_PER_BATCH, n_shingles - start)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : start + offset + batch_size]
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), ">u8", batch_size
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(batch_size, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full ``text``. Null text is treated as empty."""

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text or b"", shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    text = col("text").cast("binary")
    return limit_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), compute_fingerprints(text).alias("fingerprint")
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; no such pair is missed.
    Null texts and texts with no words have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved, rows with a null id are dropped, and other columns are ignored. Fingerprints are deduplicated
    before comparison, and no task compares more than two blocks of ``block_size`` at a time.
    Empty input gives an empty result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    fingerprints_df = materialize(
        fingerprints(documents.filter(col("doc_id").isNotNull()), shingle_words),
        "fingerprints",
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("size")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    components = distinct_df.join(
        label_components_by_min_node(
            _find_similarity_edges(distinct_df, max_distance, block_size)
        ),
        "node",
        "left",
    )
    components = components.select(
        "fingerprint", coalesce("least", "node").alias("component_id")
    )
    hot_keys = find_hot_keys(distinct_df.select("fingerprint", "size"))
    labelled_df = salted_join(
        fingerprints_df, components, ["fingerprint"], ["doc_id"], crowded=hot_keys
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    most_broadcast: int = 1 << 21,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``near_duplicates`` component, with all its columns.

    Rows to drop are chosen by id alone. If at most ``most_broadcast`` ids have rows to drop, those ids are broadcast
    and only the texts of repeated ids are shuffled. Otherwise all texts are shuffled once; the result is the same.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("stays")
    id_stats = (
        near_duplicates(documents, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(is_canonical, count("*").alias("n"))
    )
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        id_stats.filter("n > 1 OR NOT stays"), "duplicate-ids"
    )
    rows = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )

    def deduplicate_by_id(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["doc_id"], [xxhash64("row.text")])

    if n_duplicate_ids > most_broadcast:
        return deduplicate_by_id(
            rows.join(duplicate_ids.filter("NOT stays"), "doc_id", "left_anti")
        ).select("row.*")
    repeated_id_rows = rows.join(
        broadcast(duplicate_ids.filter("stays")), "doc_id", "left_semi"
    )
    return (
        rows.join(broadcast(duplicate_ids), "doc_id", "left_anti")
        .union(deduplicate_by_id(repeated_id_rows))
        .select("row.*")
    )


def _find_similarity_edges(
    distinct_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all fingerprints within ``max_distance`` of each other.

    By the pigeonhole principle, one of ``max_distance // 2 + 1`` segments differs in at most one bit. A matching
    pair therefore has an identical segment, or shares a variant of it with a wildcard at the bit where they differ.
    """
    n_segments = max_distance // 2 + 1
    segments_df = _explode_segments(distinct_df, n_segments)
    hot_key_counts = (
        segments_df.groupBy(*_SEGMENT_KEYS).count().filter(col("count") > block_size)
    )
    hot_keys = hot_key_counts.select(
        *_SEGMENT_KEYS, ceil(col("count") / block_size).cast("int").alias("blocks")
    )
    hot_keys = materialize(hot_keys, "crowded-segments")
    left, right = _build_join_signatures(
        materialize(_group_into_blocks(segments_df, hot_keys), "segment-blocks"),
        hot_keys,
        math.ceil(64 / n_segments),
    )

    def is_within_distance(a: Column, b: Column) -> Column:
        return bit_count(a["fingerprint"].bitwiseXOR(b["fingerprint"])).between(
            1, max_distance
        )

    has_match = exists(
        "left", lambda a: exists("right", lambda b: is_within_distance(a, b))
    )
    needs_verification = (size("left") * size("right") > _SMALL_PAIR_COUNT) | has_match
    pairs = left.join(right, [*_SEGMENT_KEYS, "wildcard", "partner"]).filter(
        needs_verification
    )
    pairs = pairs.select("left", "right").repartition(
        xxhash64(col("left")[0], col("right")[0])
    )
    pairs = pairs.sortWithinPartitions(
        col("left")[0], col("right")[0], xxhash64("left", "right")
    )
    return pairs.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), "a long, b long"
    )


def _explode_segments(distinct_df: DataFrame, n_segments: int) -> DataFrame:
    bit_offsets = [64 * index // n_segments for index in range(n_segments + 1)]
    values = [
        shiftrightunsigned(shiftleft("fingerprint", low), 64 - (high - low))
        for low, high in zip(bit_offsets, bit_offsets[1:])
    ]
    return distinct_df.select(
        "fingerprint", "node", posexplode(array(*values)).alias(*_SEGMENT_KEYS)
    )


def _group_into_blocks(segments_df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Collect the ``members`` of each (``segment``, ``value``), hashing each hot key into its number of ``blocks``."""
    segments_df = segments_df.join(hot_keys, _SEGMENT_KEYS, "left").fillna(
        {"blocks": 1}
    )
    segments_df = segments_df.withColumn(
        "block", pmod(xxhash64("fingerprint"), "blocks").cast("int")
    )
    members = sort_array(collect_list(struct("fingerprint", "node")))
    return segments_df.groupBy(*_SEGMENT_KEYS, "blocks", "block").agg(
        members.alias("members")
    )


def _build_join_signatures(
    blocks: DataFrame, hot_keys: DataFrame, segment_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``left`` and ``right`` blocks with their join keys. A wildcard of -1 means an exact match.

    A variant is encoded with its wildcard bit set. Each left block is replicated once per ``partner`` (the index
    of a right block), so each join key has one right block regardless of how many fingerprints share its variant.
    """
    value, block = col("value"), col("block")

    def explode_variants(bit: int) -> DataFrame:
        positions = F.filter(
            sequence(lit(0), lit(segment_bits - 1)),
            lambda position: getbit(value, position) == bit,
        )
        mask = call_function("shiftleft", lit(1).cast("long"), "wildcard")
        return blocks.withColumn("wildcard", explode(positions)).withColumn(
            "value", value.bitwiseOR(mask)
        )

    exact_df = blocks.filter((size("members") > 1) | (col("blocks") > 1)).withColumn(
        "wildcard", lit(-1)
    )
    flipped_df = (
        explode_variants(0)
        .drop("blocks")
        .join(hot_keys, _SEGMENT_KEYS, "left")
        .fillna({"blocks": 1})
    )
    left = flipped_df.withColumn("block", lit(0)).unionByName(exact_df)
    left = left.withColumn("partner", explode(sequence(block, col("blocks") - 1)))
    right = explode_variants(1).unionByName(exact_df).withColumn("partner", block)
    join_keys = [*_SEGMENT_KEYS, "wildcard", "partner"]
    return left.select(*join_keys, col("members").alias("left")), right.select(
        *join_keys, col("members").alias("right")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each block pair and yield a spanning forest of those within ``max_distance``."""
    for batch in batches:
        left_sizes, right_sizes = (
            side.value_lengths().to_numpy().astype(np.int64) for side in batch.columns
        )
        for chunk in chunk_by_size(left_sizes * right_sizes, _COMPARISONS_PER_BATCH):
            members = pa.concat_arrays(
                [side[chunk].flatten() for side in batch.columns]
            )
            hashes = members.field("fingerprint").to_numpy().view(np.uint64)
            nodes = members.field("node").to_numpy()
            candidate_counts = np.repeat(right_sizes[chunk], left_sizes[chunk])
            right_starts = len(candidate_counts) + np.repeat(
                lengths_to_offsets(right_sizes[chunk])[:-1], left_sizes[chunk]
            )
            left_indices = np.repeat(np.arange(len(candidate_counts)), candidate_counts)
            right_indices = right_starts[left_indices] + segment_positions(
                candidate_counts
            )
            is_match = (
                np.bitwise_count(hashes[left_indices] ^ hashes[right_indices])
                <= max_distance
            )
            nodes, node_indices = np.unique(nodes, return_inverse=True)
            roots = nodes[
                local_connected_components(
                    len(nodes),
                    node_indices[left_indices[is_match]],
                    node_indices[right_indices[is_match]],
                )
            ]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )
