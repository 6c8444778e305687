"""Subtractable document fingerprints based on invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph's digest is inserted into three cells of a small table. Subtracting the tables of two versions
cancels their shared paragraphs, regardless of document length. The digests that differ can then be decoded
by peeling, as long as they number fewer than about two thirds of the cells.

Table sizes double from a base size, and a fingerprint is the smallest table from which its own text's digests can
be decoded. Folding a table in half gives the next smaller size, so one table can stand in for any size. Two
fingerprints are compared at the base size first, then at doubling sizes until their difference decodes. The
original texts are not needed.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from xxhash import xxh64_intdigest

from wattloom.llm.batches import (
    limit_arrow_batch_size,
    splitmix64,
    lengths_to_offsets,
    sanitize_text,
)

NUM_HASHES = 3
DEFAULT_CELLS = 24
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u8")])
_PARAGRAPH_PATTERN = re.compile(r"\S(?:.{160,}?[.!?](?=\s)|.*)")
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double, cells int"


def split_paragraphs(text: str) -> list[str]:
    """Return the trimmed, non-blank lines. Long lines are split at the first sentence end after 160 characters."""
    return [paragraph.rstrip() for paragraph in _PARAGRAPH_PATTERN.findall(text)]


def paragraph_digests(text: str) -> list[int]:
    """Return one unsigned 64-bit digest per paragraph. Each occurrence of a repeated paragraph gets its own digest."""
    counts = Counter(paragraph.encode() for paragraph in split_paragraphs(text))
    return [
        xxh64_intdigest(paragraph, occurrence)
        for paragraph, count in counts.items()
        for occurrence in range(count)
    ]


@dataclass(frozen=True)
class SketchBatch:
    """A batch of equally sized tables. Each cell holds a count of digests, their XOR, and the XOR of their checksums."""

    cells: np.ndarray

    @classmethod
    def of(cls, digest_lists: Sequence[Sequence[int]], size: int) -> SketchBatch:
        sketches = cls(np.zeros((len(digest_lists), size), _CELL_DTYPE))
        table_ids = np.repeat(
            np.arange(len(digest_lists)), [len(digests) for digests in digest_lists]
        )
        sketches._add(
            table_ids,
            np.fromiter(
                (digest for digests in digest_lists for digest in digests), np.uint64
            ),
            np.int32(1),
        )
        return sketches

    @classmethod
    def parse(cls, fingerprints: Sequence[str], size: int | None = None) -> SketchBatch:
        """Deserialize ``fingerprints``. If given, ``size`` must divide each table's size, and tables are folded to it."""
        tables = [
            np.frombuffer(base64.b64decode(fingerprint), _CELL_DTYPE)
            for fingerprint in fingerprints
        ]
        lengths = np.array([len(table) for table in tables])
        cells = np.zeros((len(tables), size or lengths[0]), _CELL_DTYPE)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            subtables = np.frombuffer(
                b"".join(tables[row].tobytes() for row in rows), _CELL_DTYPE
            )
            subtables = subtables.reshape(
                len(rows), NUM_HASHES, -1, cells.shape[1] // NUM_HASHES
            )
            for name, combine in (
                ("count", np.add),
                ("digests", np.bitwise_xor),
                ("checks", np.bitwise_xor),
            ):
                cells[name][rows] = combine.reduce(subtables[name], axis=2).reshape(
                    len(rows), -1
                )
        return cls(cells)

    def fingerprints(self) -> list[str]:
        return [base64.b64encode(table.tobytes()).decode() for table in self.cells]

    def __sub__(self, other: SketchBatch) -> SketchBatch:
        cells = self.cells.copy()
        cells["count"] -= other.cells["count"]
        cells["digests"] ^= other.cells["digests"]
        cells["checks"] ^= other.cells["checks"]
        return SketchBatch(cells)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of fully decoded tables, and the table index, value and count (1 or -1) of their digests."""
        residual = SketchBatch(self.cells.copy())
        size = self.cells.shape[1]
        flat_cells = residual.cells.reshape(-1)
        recovered = []
        updated_indices = np.arange(flat_cells.size)
        while not recovered or len(updated_indices):
            cells = flat_cells[updated_indices]
            is_pure = (np.abs(cells["count"]) == 1) & (
                cells["checks"] == _checksum(cells["digests"])
            )
            table_ids = updated_indices[is_pure] // size
            cells = cells[is_pure]
            unique_indices = np.unique(
                cells["digests"] ^ splitmix64(table_ids), return_index=True
            )[1]
            table_ids = table_ids[unique_indices]
            digests = cells["digests"][unique_indices]
            counts = cells["count"][unique_indices]
            recovered.append((table_ids, digests, counts))
            updated_indices = residual._add(table_ids, digests, -counts)
        is_decoded = ~(
            (residual.cells["count"] != 0)
            | (residual.cells["digests"] != 0)
            | (residual.cells["checks"] != 0)
        ).any(axis=1)
        table_ids, digests, counts = map(np.concatenate, zip(*recovered))
        in_decoded_table = is_decoded[table_ids]
        return (
            is_decoded,
            table_ids[in_decoded_table],
            digests[in_decoded_table],
            counts[in_decoded_table],
        )

    def _add(
        self, table_ids: np.ndarray, digests: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Insert each digest into one cell in each third of its table, and return the updated cells' flat indices."""
        flat_cells = self.cells.reshape(-1)
        subtable_size = self.cells.shape[1] // NUM_HASHES
        checksums = _checksum(digests)
        updated_indices = []
        for hash_index in range(NUM_HASHES):
            cell_indices = (table_ids * NUM_HASHES + hash_index) * subtable_size + (
                splitmix64(checksums + hash_index) % subtable_size
            ).astype(np.intp)
            np.add.at(flat_cells["count"], cell_indices, counts)
            np.bitwise_xor.at(flat_cells["digests"], cell_indices, digests)
            np.bitwise_xor.at(flat_cells["checks"], cell_indices, checksums)
            updated_indices.append(cell_indices)
        return np.concatenate(updated_indices)


def fingerprint(text_col: str, cells: int = DEFAULT_CELLS) -> Column:
    """Compute the Base64 fingerprint of the full text in ``text_col``, using a base table size of ``cells``.

    Null text is treated as empty. Identical texts have the same fingerprint, as do texts that differ only in
    line order or blank lines. Each cell takes 20 bytes, and each paragraph needs about two cells.
    """
    _validate_cell_count(cells)

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            _smallest_decodable_sketches(
                [paragraph_digests(text.as_py()) for text in texts], cells
            ),
            pa.string(),
        )

    return compute_fingerprints(sanitize_text(text_col))


def fingerprint_documents(
    documents: DataFrame, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    Rows are processed independently: duplicates are preserved, empty input stays empty, and there is no shuffle.
    """
    return limit_arrow_batch_size(documents).withColumn(
        "fingerprint", fingerprint("text", cells)
    )


def diff_fingerprints(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Compute the diff of two texts as a struct, using only their fingerprints ``old`` and ``new``.

    The struct holds the sorted digests of the ``removed`` and ``added`` paragraphs (as signed integers), and
    ``likeness``, the Jaccard similarity of the paragraphs (1 if neither text has any). The diff is always complete;
    the ``cells`` field is the table size at which it decoded. A null fingerprint is treated as an empty text.
    """
    _validate_cell_count(cells)

    @arrow_udf(_DIFF_SCHEMA)
    def compute_diffs(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        (empty_fingerprint,) = _smallest_decodable_sketches([[]], cells)
        return _reconcile_sketches(
            old_fingerprints.fill_null(empty_fingerprint).to_pylist(),
            new_fingerprints.fill_null(empty_fingerprint).to_pylist(),
            cells,
        )

    return compute_diffs(old, new)


def compare_versions(
    versions: DataFrame,
    old: str,
    new: str,
    name: str = "changes",
    cells: int = DEFAULT_CELLS,
) -> DataFrame:
    """Add a struct column ``name`` with the ``diff_fingerprints`` result for two text columns, plus both fingerprints."""
    fingerprint_pair = struct(
        fingerprint(old, cells).alias("old_fingerprint"),
        fingerprint(new, cells).alias("new_fingerprint"),
    )
    old_fingerprint = col(name)["old_fingerprint"]
    new_fingerprint = col(name)["new_fingerprint"]
    diff = (
        diff_fingerprints(old_fingerprint, new_fingerprint, cells)
        .withField("old_fingerprint", old_fingerprint)
        .withField("new_fingerprint", new_fingerprint)
    )
    return (
        limit_arrow_batch_size(versions)
        .withColumn(name, fingerprint_pair)
        .withColumn(name, diff)
    )


def _validate_cell_count(cells: int) -> None:
    if cells < NUM_HASHES or cells % NUM_HASHES:
        raise ValueError(f"cells must be a positive multiple of {NUM_HASHES}")


def _checksum(digests: np.ndarray) -> np.ndarray:
    return splitmix64(~digests)


def _smallest_decodable_sketches(digest_lists: list[list[int]], size: int) -> list[str]:
    """Serialize each digest list as the smallest table that fully decodes, doubling from ``size``."""
    fingerprints = np.empty(len(digest_lists), object)
    pending = np.arange(len(digest_lists))
    lengths = np.array([len(digests) for digests in digest_lists])
    while len(pending):
        candidates = pending[lengths[pending] <= size]
        sketches = SketchBatch.of([digest_lists[row] for row in candidates], size)
        is_decoded = sketches.peel()[0]
        fingerprints[candidates[is_decoded]] = SketchBatch(
            sketches.cells[is_decoded]
        ).fingerprints()
        pending = np.setdiff1d(pending, candidates[is_decoded])
        size = 2 * size
    return fingerprints.tolist()


def _resize_sketches(fingerprints: list[str], size: int) -> SketchBatch:
    """Convert fingerprints to tables of ``size`` cells. Larger tables are folded; smaller are decoded and rebuilt."""
    sizes = np.array(
        [
            len(fingerprint) * 3 // 4 // _CELL_DTYPE.itemsize
            for fingerprint in fingerprints
        ]
    )
    sketches = SketchBatch(np.zeros((len(sizes), size), _CELL_DTYPE))
    foldable_rows = np.flatnonzero(sizes >= size)
    sketches.cells[foldable_rows] = SketchBatch.parse(
        [fingerprints[row] for row in foldable_rows], size
    ).cells
    for smaller_size in np.unique(sizes[sizes < size]):
        rows = np.flatnonzero(sizes == smaller_size)
        is_decoded, table_ids, digests, counts = SketchBatch.parse(
            [fingerprints[row] for row in rows]
        ).peel()
        if not is_decoded.all():
            raise ValueError("a fingerprint is damaged")
        sketches._add(rows[table_ids], digests, counts)
    return sketches


def _reconcile_sketches(old: list[str], new: list[str], size: int) -> pa.StructArray:
    pending, decoded_sizes, recovered = (
        np.arange(len(old)),
        np.empty(len(old), np.int32),
        [],
    )
    n_old = np.zeros(len(old), np.int64)
    while len(pending):
        old_sketches, new_sketches = (
            _resize_sketches([side[row] for row in pending], size)
            for side in (old, new)
        )
        is_decoded, table_ids, digests, counts = (old_sketches - new_sketches).peel()
        recovered.append((pending[table_ids], digests.view(np.int64), counts))
        n_old[pending], decoded_sizes[pending] = (
            old_sketches.cells["count"].sum(axis=1) // NUM_HASHES,
            size,
        )
        pending, size = pending[~is_decoded], 2 * size

    rows, digests, counts = map(np.concatenate, zip(*recovered))
    sort_order = np.lexsort([digests, rows])
    indices_by_sign = [sort_order[counts[sort_order] == sign] for sign in (1, -1)]
    n_removed, n_added = lengths = [
        np.bincount(rows[indices], minlength=len(old)) for indices in indices_by_sign
    ]
    digest_lists = [
        pa.ListArray.from_arrays(lengths_to_offsets(length), digests[indices])
        for length, indices in zip(lengths, indices_by_sign)
    ]
    similarity = np.divide(
        n_old - n_removed,
        n_old + n_added,
        out=np.ones(len(old)),
        where=n_old + n_added > 0,
    )
    return pa.StructArray.from_arrays(
        [*digest_lists, similarity, decoded_sizes],
        ["removed", "added", "likeness", "cells"],
    )
