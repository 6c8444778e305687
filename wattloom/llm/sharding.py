"""Partition documents by metadata into shards of equal byte size, using a k-d tree (Bentley, 1975).

Each document has one sort key per dimension. The high bits hold the metadata value, scaled to its range
in the corpus; the low bits break ties, first by text and then by id. Weighted medians are found by
iteratively refining histograms of these keys, so building the tree does not sort or shuffle the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from wattloom.llm.ordering import with_prefix_sum
from wattloom.operators.skew import find_hot_keys, salted_join
from wattloom.session import materialize

ROW_OVERHEAD = 16
_VALUE_BITS, _TEXT_BITS, _ID_BITS = 20, 20, 23
_TIEBREAK_BITS = _TEXT_BITS + _ID_BITS
_MAX_KEY = 2**63 - 1
_BINS_PER_PASS = 1 << 18


@dataclass(frozen=True)
class KdTree:
    """Array-backed k-d tree with one node per shard boundary. Shards ``low`` to ``high`` split at ``(low + high) // 2``.

    At boundary ``s``, keys in ``dimension[s]`` greater than ``threshold[s]`` go right. The exception is
    ``pivot[s]``, the key of a group of duplicate texts that straddled the median; that whole group goes left.
    """

    dimension: np.ndarray
    threshold: np.ndarray
    pivot: np.ndarray

    @property
    def shards(self) -> int:
        return len(self.dimension)

    @property
    def depth(self) -> int:
        return (self.shards - 1).bit_length()

    def descend(self, keys: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard range of each row of ``keys`` after traversing ``levels`` levels of the tree."""
        low = np.zeros(len(keys), np.int32)
        high = np.full(len(keys), self.shards, np.int32)
        for _ in range(levels):
            boundary = (low + high) // 2
            key = keys[np.arange(len(keys)), self.dimension[boundary]]
            goes_right = (key > self.threshold[boundary]) & (
                key != self.pivot[boundary]
            ) | (boundary == low)
            low = np.where(goes_right, boundary, low)
            high = np.where(goes_right, high, boundary)
        return low, high


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
    keep: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``shard``, ``slot`` (contiguous within a shard) and ``keep`` columns.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. A row's size is the UTF-8 length of
    ``text`` (0 if null) plus ``ROW_OVERHEAD``. Each node splits on the widest of the metadata ``dimensions``, in
    proportion to the shard count on each side, to within ``tolerance`` of a shard or else one document.

    Duplicate texts use the metadata of the row with the smallest id, and share a shard unless their combined size
    exceeds one shard. A duplicate group that straddles a median goes entirely to one side, and the split point
    shifts to compensate. Only if it then lands in a second group is the split off, by up to half of that group.
    Null and NaN sort first. Strings are categorical and ordered by a hash of all their bytes. Duplicate rows share
    a shard and each get their own slot. Slot order is pseudorandom but deterministic. With fewer documents than
    shards, some shards are empty; with empty input, all are.
    """
    if (
        (shards is None) == (target_bytes is None)
        or not dimensions
        or (shards or target_bytes or 0) < 1
    ):
        raise ValueError(
            "give at least one dimension, and a positive number of either shards or target_bytes"
        )
    size = (coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD).alias(
        "size"
    )
    values = struct(
        *(
            _to_finite_number(documents, name).alias(f"value{index}")
            for index, name in enumerate(dimensions)
        )
    )
    passthrough = struct(
        "doc_id", *(col(name).alias(f"kept{index}") for index, name in enumerate(keep))
    )
    metadata_df = documents.select(
        xxhash64("text").alias("digest"),
        size,
        values.alias("values"),
        passthrough.alias("kept"),
    )
    metadata_df = materialize(metadata_df, "shard-metadata")

    value_cols = [col(f"values.value{index}") for index in range(len(dimensions))]
    min_max_aggs = (
        agg_fn(column) for column in value_cols for agg_fn in (F.min, F.max)
    )
    n_rows, total_bytes, *bounds = metadata_df.agg(
        F.count("*"), F.sum("size"), *min_max_aggs
    ).first()
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))
    tolerance_bytes = tolerance * (total_bytes or 0) / shards
    coordinates = [
        _scale_coordinate(column, *bounds[2 * index : 2 * index + 2])
        for index, column in enumerate(value_cols)
    ]
    points = materialize(
        _with_kd_keys(metadata_df, coordinates, (total_bytes or 0) / shards),
        "shard-keys",
    )
    tree = _build_kd_tree(
        points.select("keys", "size"), len(dimensions), shards, tolerance_bytes
    )

    @arrow_udf("int")
    def lookup_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            tree.descend(_keys_to_matrix(keys, len(dimensions)), tree.depth)[0]
        )

    assigned_df = points.select(
        "kept",
        "size",
        lookup_shard("keys").alias("shard"),
        xxhash64("kept.doc_id").alias("draw"),
    )
    bucket = pmod("draw", lit(math.isqrt(n_rows // shards) + 1))
    assigned_df = with_prefix_sum(
        assigned_df, ["shard"], bucket, ["draw", "kept.doc_id", "size"], lit(1), "slot"
    )
    passthrough_cols = (
        col(f"kept.kept{index}").alias(name) for index, name in enumerate(keep)
    )
    return assigned_df.select("kept.doc_id", "size", "shard", "slot", *passthrough_cols)


def write_shards(documents: DataFrame, placement: DataFrame, path: str) -> None:
    """Write one directory per shard of ``placement``. Ids must be unique. Files sorted by name are in slot order."""
    assigned_df = documents.drop("shard", "slot").join(
        placement.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_finite_number(documents: DataFrame, name: str) -> Column:
    """Convert a metadata column to a finite double. Null, NaN and infinite values become null."""
    column = col(name)
    data_type = documents.schema[name].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return column.cast("timestamp").cast("double")
    if isinstance(data_type, (NumericType, BooleanType)):
        return when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return when(column.isNotNull(), xxhash64(column.cast("string")).cast("double"))


def _scale_coordinate(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Min-max scale ``value`` to an integer of ``_VALUE_BITS`` bits."""
    if min_value is None or min_value == max_value:
        return lit(0).cast("long")
    scaled = try_divide(
        value / 2 - min_value / 2, lit(max_value / 2 - min_value / 2)
    ) * (2**_VALUE_BITS - 2)
    return coalesce(floor(scaled) + 1, lit(0))


def _with_kd_keys(
    df: DataFrame, coordinates: Sequence[Column], shard_bytes: float
) -> DataFrame:
    """Add the ``keys`` column. Duplicate texts get the same keys unless their combined size exceeds a shard."""
    groups = df.groupBy("digest").agg(
        F.min(struct("kept.doc_id", "values"))["values"].alias("values"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("size"),
    )
    hot_keys = find_hot_keys(groups.select("digest", "size"))
    df = salted_join(
        df.drop("values"),
        groups.drop("size"),
        ["digest"],
        ["kept.doc_id"],
        crowded=hot_keys,
    )
    id_if_oversized = when(col("bytes") > shard_bytes, col("kept.doc_id"))
    text_tiebreaker = shiftleft(shiftrightunsigned("digest", 64 - _TEXT_BITS), _ID_BITS)
    tiebreaker = text_tiebreaker + shiftrightunsigned(
        xxhash64("digest", id_if_oversized), 64 - _ID_BITS
    )
    keys = array(
        *(
            shiftleft(coordinate, _TIEBREAK_BITS) + tiebreaker
            for coordinate in coordinates
        )
    )
    return df.select("kept", "size", keys.alias("keys"))


def _build_kd_tree(
    points: DataFrame, n_dimensions: int, shards: int, tolerance_bytes: float
) -> KdTree:
    """Build the tree level by level. Only histograms are collected to the driver; ``shards`` bounds their size."""
    tree = KdTree(
        np.zeros(shards, np.intp), np.full(shards, _MAX_KEY), np.full(shards, -1)
    )
    nodes = [(0, shards)]
    for level in range(tree.depth):
        shard_ranges = {
            (low + high) // 2: (low, high) for low, high in nodes if high - low > 1
        }
        full_ranges = {
            (boundary, dimension): (0, _MAX_KEY)
            for boundary in shard_ranges
            for dimension in range(n_dimensions)
        }
        coarse_histograms = _collect_histograms(
            points, n_dimensions, tree, level, full_ranges
        )
        histograms = {}
        remaining_bytes = {}
        for boundary, candidates in groupby(
            coarse_histograms.items(), lambda item: item[0][0]
        ):
            split, bins = max(candidates, key=lambda item: _value_span(item[1]))
            low, high = shard_ranges[boundary]
            tree.dimension[boundary] = split[1]
            histograms[split], remaining_bytes[split] = bins, bins[:, 2].sum() * (
                boundary - low
            ) / (high - low)

        target_left_bytes = dict(remaining_bytes)
        while histograms:
            refined_ranges, retry_histograms = {}, {}
            for split, bins in histograms.items():
                cumulative_bytes, boundary = np.cumsum(bins[:, 2]), split[0]
                median_bin = min(
                    int(np.searchsorted(cumulative_bytes, remaining_bytes[split])),
                    len(bins) - 1,
                )
                min_key, max_key, bin_bytes, count = bins[median_bin].tolist()
                remaining_bytes[split] -= cumulative_bytes[median_bin] - bin_bytes
                splits_group = (
                    count > 1
                    and tolerance_bytes
                    < remaining_bytes[split]
                    < bin_bytes - tolerance_bytes
                )
                if min_key < max_key and bin_bytes > tolerance_bytes:
                    refined_ranges[split] = (min_key, max_key)
                elif (
                    splits_group
                    and tree.pivot[boundary] < 0
                    and bin_bytes <= target_left_bytes[split]
                ):
                    (
                        tree.pivot[boundary],
                        remaining_bytes[split],
                        retry_histograms[split],
                    ) = (
                        min_key,
                        target_left_bytes[split] - bin_bytes,
                        coarse_histograms[split],
                    )
                else:
                    tree.threshold[boundary] = (
                        max_key
                        if 2 * remaining_bytes[split] >= bin_bytes
                        else min_key - 1
                    )
            histograms = retry_histograms | (
                _collect_histograms(points, n_dimensions, tree, level, refined_ranges)
                if refined_ranges
                else {}
            )
        nodes = [
            child
            for boundary, (low, high) in shard_ranges.items()
            for child in ((low, boundary), (boundary, high))
        ]
    return tree


def _value_span(bins: np.ndarray) -> int:
    return (bins[-1, 1] >> _TIEBREAK_BITS) - (bins[0, 0] >> _TIEBREAK_BITS)


def _collect_histograms(
    points: DataFrame,
    n_dimensions: int,
    tree: KdTree,
    level: int,
    key_ranges: dict[tuple[int, int], tuple[int, int]],
) -> dict[tuple[int, int], np.ndarray]:
    """Histogram the key range of each (boundary, dimension) at ``level``. A bin is (min key, max key, bytes, count)."""
    n_bins = max(16, min(4096, _BINS_PER_PASS // len(key_ranges)))
    min_keys = np.zeros((tree.shards, n_dimensions), np.int64)
    max_keys = np.full((tree.shards, n_dimensions), -1)
    for split, (low, high) in key_ranges.items():
        min_keys[split], max_keys[split] = low, high

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys_to_matrix(batch["keys"], n_dimensions)
            low, high = tree.descend(keys, level)
            boundaries = (low + high) // 2
            in_range = (keys >= min_keys[boundaries]) & (keys <= max_keys[boundaries])
            row, dimension = np.nonzero(in_range & (boundaries > low)[:, None])
            split = (boundaries[row], dimension)
            key = keys[row, dimension]
            bin_index = (key - min_keys[split]) // (
                (max_keys[split] - min_keys[split]) // n_bins + 1
            )
            columns = [
                boundaries[row],
                dimension,
                bin_index,
                key,
                batch["size"].to_numpy()[row],
            ]
            yield pa.record_batch(
                columns, ["border", "dimension", "bin", "key", "size"]
            )

    binned = points.mapInArrow(
        assign_bins, "border int, dimension long, bin long, key long, size long"
    )
    aggregations = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    binned = binned.groupBy("border", "dimension", "bin").agg(*aggregations).toArrow()
    bin_stats = np.column_stack(
        [column.to_numpy() for column in binned.columns]
    ).astype(np.int64)
    bin_stats = bin_stats[np.lexsort(bin_stats[:, 2::-1].T)]
    splits, start_indices = np.unique(bin_stats[:, :2], axis=0, return_index=True)
    return dict(
        zip(map(tuple, splits.tolist()), np.split(bin_stats[:, 3:], start_indices[1:]))
    )


def _keys_to_matrix(keys: pa.Array, n_dimensions: int) -> np.ndarray:
    return keys.flatten().to_numpy().reshape(-1, n_dimensions)
