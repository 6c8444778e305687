"""Near-duplicate detection for embeddings using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector matches it if their inner product exceeds a threshold. Similar vectors
tend to match the same filters, so only vectors that share a filter are compared. The directions are codewords
of random product codes, so a vector's filters can be enumerated without testing every one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattloom.llm.batches import limit_arrow_batch_size, lengths_to_offsets
from wattloom.llm.graph import label_components_by_min_node, local_connected_components
from wattloom.operators.skew import find_hot_keys, key_sizes, salted_join
from wattloom.session import materialize

_MIN_BLOCK_WIDTH = 16
_MAX_SCORES_PER_CHUNK = 1 << 20
_NUM_TRIAL_PAIRS = 2000
_SIGN_BITS = 128
_BUCKET_KEYS = ["label", "dimension", "filter"]


@dataclass(frozen=True)
class ProductCode:
    """A code of ``words ** blocks`` unit directions: a random rotation, then one of ``words`` codewords per block."""

    rotation: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def random(
        cls, dimension: int, blocks: int, words: int, rng: np.random.Generator
    ) -> ProductCode:
        width = max(_MIN_BLOCK_WIDTH, math.ceil(dimension / blocks))
        rotation = np.linalg.qr(rng.standard_normal((blocks * width, dimension)))[0].T
        return cls(
            rotation,
            normalize_rows(rng.standard_normal((blocks, words, width)))
            / math.sqrt(blocks),
        )

    @property
    def size(self) -> int:
        return self.codebooks.shape[1] ** len(self.codebooks)

    @property
    def threshold(self) -> float:
        """The inner product threshold at which a random vector matches about one direction."""
        z_score = -NormalDist().inv_cdf(1 / self.size)
        return math.sqrt(1 - math.exp(-(z_score**2) / self.rotation.shape[1]))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, direction) index pairs for which a unit vector exceeds the threshold.

        A vector with no such direction is paired with its nearest one. Candidates are extended block by
        block and pruned once even the best remaining codewords cannot reach the threshold.
        """
        blocks, words, width = self.codebooks.shape
        scores = (vectors @ self.rotation).reshape(-1, blocks, width).swapaxes(
            0, 1
        ) @ self.codebooks.swapaxes(1, 2)
        max_scores = scores.max(axis=2)
        rows = np.arange(len(vectors))
        directions = np.zeros(len(vectors), np.int64)
        slack = np.maximum(max_scores.sum(axis=0) - self.threshold, 0)
        for block in range(blocks):
            remaining_slack = slack[:, None] - (
                max_scores[block, rows, None] - scores[block, rows]
            )
            candidates, codewords = np.nonzero(remaining_slack >= 0)
            rows = rows[candidates]
            directions = directions[candidates] * words + codewords
            slack = remaining_slack[candidates, codewords]
        return rows, directions


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def codes_for(
    dimension: int, blocks: int, words: int, min_cosine: float, recall: float, seed: int
) -> list[ProductCode]:
    """Generate enough independent codes for a pair at exactly ``min_cosine`` to collide with probability ``recall``.

    A pair collides if it shares a filter. The random rotation makes that probability the same for all
    such pairs, so it is estimated from random ones.
    """
    rng = np.random.default_rng([seed, dimension])
    codes = (ProductCode.random(dimension, blocks, words, rng) for _ in count())
    trial_code = ProductCode.random(max(dimension, 2), blocks, words, rng)
    anchors, orthogonal = rng.standard_normal(
        (2, _NUM_TRIAL_PAIRS, len(trial_code.rotation))
    )
    anchors = normalize_rows(anchors)
    orthogonal = normalize_rows(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    matches = [
        set(zip(*map(np.ndarray.tolist, _find_matching_filters(vectors, [trial_code]))))
        for vectors in (anchors, neighbors)
    ]
    num_collisions = len({row for row, _ in matches[0] & matches[1]})
    return list(
        islice(
            codes,
            math.ceil(
                math.log(1 - recall)
                / math.log(1 - (num_collisions + 1) / (_NUM_TRIAL_PAIRS + 2))
            ),
        )
    )


def near_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    blocks: int = 2,
    bucket_size: int = 64,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows it links to), ``component_id``
    (the minimum id in its component) and ``kept`` (whether it has that id).

    Two rows are linked if they have the same ``label`` and ``embedding`` length and their cosine similarity,
    in double precision, is at least ``min_cosine``. There are no false positives. A pair at exactly the
    threshold is found with probability about ``recall``, and more similar pairs with higher probability.
    Code size scales with the largest label so that each filter holds about ``bucket_size`` vectors. Oversized
    buckets are split into tiles of ``tile_size`` by ``tile_size`` and compared exhaustively; links are
    counted per tile without emitting each pair.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a non-finite value.
    Duplicate rows are linked like any other identical vectors. Rows with a null id are dropped, and other
    columns are ignored. Empty input gives an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    label, vector = col("label"), col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    content_hash = struct(
        *(xxhash64(lit(half), label, vector).alias(f"half{half}") for half in range(2))
    )
    df = limit_arrow_batch_size(embeddings_df).filter(col("vec_id").isNotNull())
    df = df.select(
        col("vec_id").cast("long"),
        "label",
        "embedding",
        when(is_valid, content_hash).alias("content"),
    )

    valid_df = df.filter(col("content").isNotNull())
    first_values = (first(name).alias(name) for name in ("label", "embedding"))
    distinct_df = valid_df.groupBy("content").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), *first_values
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    max_label_size = (
        distinct_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    words = max(4, math.ceil((max_label_size / bucket_size) ** (1 / blocks)))
    make_codes = partial(
        codes_for,
        blocks=blocks,
        words=words,
        min_cosine=min_cosine,
        recall=recall,
        seed=seed,
    )
    signatures_df = materialize(
        _assign_filters(distinct_df, make_codes, seed), "vector-filters"
    )

    tiles_df = _build_tiles(
        distinct_df,
        _assign_buckets(
            signatures_df, tile_size, _max_sign_flips(min_cosine, (1 - recall) / 100)
        ),
    )
    edges_df = tiles_df.mapInArrow(
        partial(_verify_candidates, min_cosine=min_cosine), "a long, b long, links long"
    )
    edges_df = materialize(edges_df, "vector-links")
    link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = distinct_df.join(link_counts_df, "node", "left").join(
        label_components_by_min_node(edges_df.filter("a != b")), "node", "left"
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    components_df = components_df.select(
        "content",
        n_links.alias("n_links"),
        coalesce("least", "node").alias("component_id"),
    )

    hot_keys = find_hot_keys(distinct_df.select("content", col("copies").alias("size")))
    linked_df = salted_join(
        valid_df.select("vec_id", "content"),
        components_df,
        ["content"],
        ["vec_id"],
        crowded=hot_keys,
    )
    invalid_df = df.filter(col("content").isNull()).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    result_df = linked_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return result_df.withColumn("kept", col("vec_id") == col("component_id"))


def _find_matching_filters(
    vectors: np.ndarray, codes: list[ProductCode]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching (row, filter id) pairs, sorted by row. Filter ids are consecutive across codes."""
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // codes[0].codebooks[..., 0].size)
    pairs = []
    for start in range(0, len(vectors), chunk_size):
        for code_index, code in enumerate(codes):
            rows, directions = code.decode(vectors[start : start + chunk_size])
            pairs.append((start + rows, code_index * code.size + directions))
    rows, filters = map(np.concatenate, zip(*pairs))
    order = np.argsort(rows, kind="stable")
    return rows[order], filters[order]


def _assign_filters(
    distinct_df: DataFrame, make_codes: Callable[[int], list[ProductCode]], seed: int
) -> DataFrame:
    """Return each vector's key columns, matching ``filters`` and random-hyperplane sign bits (``signs``)."""

    @arrow_udf("filters array<long>, signs array<long>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes_by_dimension: dict[int, list[ProductCode]] = {}
        for vectors in batches:
            lengths = vectors.value_lengths().to_numpy()
            parts = []
            for dimension in np.unique(lengths).tolist():
                if dimension not in codes_by_dimension:
                    codes_by_dimension[dimension] = make_codes(dimension)
                values = (
                    vectors.filter(lengths == dimension)
                    .flatten()
                    .to_numpy()
                    .astype(np.float64)
                )
                unit_vectors = normalize_rows(values.reshape(-1, dimension))
                rows, filters = _find_matching_filters(
                    unit_vectors, codes_by_dimension[dimension]
                )
                hyperplanes = np.random.default_rng(
                    [seed, dimension, _SIGN_BITS]
                ).standard_normal((dimension, _SIGN_BITS))
                signs = np.packbits(unit_vectors @ hyperplanes > 0).view(np.int64)
                columns = [
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(np.bincount(rows)), filters
                    ),
                    pa.ListArray.from_arrays(
                        np.arange(len(unit_vectors) + 1) * (_SIGN_BITS // 64), signs
                    ),
                ]
                parts.append(pa.StructArray.from_arrays(columns, ["filters", "signs"]))
            yield pa.concat_arrays(parts).take(
                np.argsort(np.argsort(lengths, kind="stable"))
            )

    dimension = F.size("embedding").alias("dimension")
    signature = compute_signatures("embedding").alias("described")
    return (
        distinct_df.select("content", "label", dimension, signature)
        .select("*", "described.*")
        .drop("described")
    )


def _max_sign_flips(min_cosine: float, miss_rate: float) -> int:
    """Return the sign-bit Hamming distance that a pair at ``min_cosine`` exceeds with probability below ``miss_rate``."""
    flip_prob = math.acos(min_cosine) / math.pi
    pmf = [
        math.comb(_SIGN_BITS, k) * flip_prob**k * (1 - flip_prob) ** (_SIGN_BITS - k)
        for k in range(_SIGN_BITS + 1)
    ]
    return min(_SIGN_BITS, int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate)))


def _assign_buckets(
    signatures_df: DataFrame, tile_size: int, max_flips: int
) -> DataFrame:
    """Assign each vector its ``buckets``: a ``filter`` id and the number of ``blocks`` that bucket is split into.

    Sign bits are compared first, so a vector is only shuffled to buckets where it has a candidate match.
    Oversized buckets skip this prefilter and receive all of their vectors.
    """

    @arrow_udf("array<boolean>")
    def has_candidate(buckets: pa.Array) -> pa.Array:
        signs = (
            buckets.flatten()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, _SIGN_BITS // 64)
        )
        offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
        mask = np.empty(len(signs), bool)
        for start, end in zip(offsets, offsets[1:]):
            hamming_distances = sum(
                np.bitwise_count(word[:, None] ^ word) for word in signs[start:end].T
            )
            mask[start:end] = (hamming_distances <= max_flips).sum(axis=1) > 1
        return pa.ListArray.from_arrays(offsets, mask)

    entries_df = signatures_df.select(
        "content", "signs", "label", "dimension", explode("filters").alias("filter")
    )
    oversized_df = materialize(
        key_sizes(entries_df, _BUCKET_KEYS, above=tile_size), "crowded-filters"
    )
    sized_df = salted_join(entries_df, oversized_df, _BUCKET_KEYS, ["content"], "left")
    size = col("size")

    members = collect_list(struct("content", "signs")).alias("met")
    buckets_df = sized_df.filter(size.isNull()).groupBy(*_BUCKET_KEYS).agg(members)
    flagged_df = buckets_df.filter(F.size("met") > 1).withColumn(
        "has_partner", has_candidate("met.signs")
    )
    candidates = explode(
        F.filter("met.content", lambda _, index: col("has_partner")[index])
    )
    assignments_df = flagged_df.select(
        candidates.alias("content"), "filter", lit(1).alias("blocks")
    )
    assignments_df = assignments_df.union(
        sized_df.dropna(subset="size").select(
            "content", "filter", ceil(size / tile_size).cast("int")
        )
    )
    return assignments_df.groupBy("content").agg(
        collect_list(struct("filter", "blocks")).alias("buckets")
    )


def _build_tiles(distinct_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Collect the ``members`` of each tile: one tile per bucket, or one per pair of blocks in an oversized bucket."""
    exploded_df = distinct_df.join(assignments_df, "content").select(
        "*", inline("buckets")
    )
    block = pmod(col("content.half0"), col("blocks")).cast("int")
    exploded_df = exploded_df.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    earlier_filters = F.filter(
        col("buckets.filter"), lambda filter_id: filter_id < col("filter")
    )
    is_right = block > col("partner")
    member = struct(
        "node",
        "copies",
        is_right.alias("is_right"),
        earlier_filters.alias("earlier"),
        "embedding",
    )
    tile_keys = [
        least(block, "partner").alias("left"),
        greatest(block, "partner").alias("right"),
    ]
    tiles_df = exploded_df.groupBy(
        "label", F.size("embedding"), "filter", *tile_keys
    ).agg(collect_list(member).alias("members"))
    return tiles_df.select(
        (col("left") == col("right")).alias("is_diagonal"), "members"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Compare candidate pairs by exact cosine similarity within each tile.

    Yields a row per linked node ``a``, with its ``links`` count in the tile and the minimum node ``b`` of
    its connected component in the tile.
    """
    for batch in batches:
        members = batch["members"].flatten()
        nodes, copies, is_right = (
            members.field(name).to_numpy(False)
            for name in ("node", "copies", "is_right")
        )
        vectors, results = members.field("embedding"), []
        values = vectors.flatten().to_numpy()
        vector_offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        tile_offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        for is_diagonal, start, end in zip(
            batch["is_diagonal"].to_pylist(), tile_offsets, tile_offsets[1:]
        ):
            order = np.argsort(nodes[start:end])
            unit_vectors = normalize_rows(
                values[vector_offsets[start] : vector_offsets[end]]
                .reshape(end - start, -1)[order]
                .astype(np.float64)
            )
            tile = start + order
            left = np.flatnonzero(~is_right[tile])
            right = left if is_diagonal else np.flatnonzero(is_right[tile])
            is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            if not (
                is_similar := np.triu(is_similar, 1) if is_diagonal else is_similar
            ).any():
                continue
            a, b = np.nonzero(
                is_similar
                & ~_shares_earlier_filter(
                    members.field("earlier").take(tile), left, right
                )
            )
            a = left[a]
            b = right[b]
            link_counts = np.zeros(len(tile), np.int64)
            np.add.at(link_counts, a, copies[tile][b])
            np.add.at(link_counts, b, copies[tile][a])
            results.append(
                np.stack(
                    [
                        nodes[tile],
                        nodes[tile][local_connected_components(len(tile), a, b)],
                        link_counts,
                    ]
                )[:, link_counts > 0]
            )
        if results:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["a", "b", "links"]
            )


def _shares_earlier_filter(
    earlier_filters: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share an earlier filter, so each pair is counted only in its first one."""
    filters, columns = np.unique(
        earlier_filters.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(earlier_filters), len(filters)), np.float32)
    membership[
        np.repeat(
            np.arange(len(earlier_filters)), earlier_filters.value_lengths().to_numpy()
        ),
        columns,
    ] = 1
    return membership[left] @ membership[right].T > 0
