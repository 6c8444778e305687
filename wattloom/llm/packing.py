"""Packing documents into training sequences with the Harmonic algorithm (Lee and Lee, 1985)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, substring, transform

from wattloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    sanitize_text,
    buffers_to_strings,
)
from wattloom.llm.tokens import broadcast_encoder

ID_BYTES = 4
_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
_SEQUENCE_SCHEMA = (
    "sequence_id long, size_class int, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class HarmonicPacker:
    """Packs a stream of documents with one open bin per size class.

    Class ``k`` holds lengths in ``(capacity / (k + 1), capacity / k]``, and its bins close at exactly ``k``
    pieces. A piece that would leave more than ``max_padding`` of its slot empty is split to fill a slot of
    the next class, and the remainder is reclassified. The last class packs all shorter pieces sequentially
    and, on ``finish``, the pieces from any bins that are still open. As a result, the padding fraction of
    every bin except the final one is at most ``max_padding``.
    """

    capacity: int
    classes: int
    max_padding: float

    def __post_init__(self) -> None:
        if not (1 <= self.classes <= self.capacity and 0 <= self.max_padding < 1):
            raise ValueError("need 1 <= classes <= capacity and 0 <= max_padding < 1")
        self._open: dict[int, list[Piece]] = {
            size_class: [] for size_class in range(1, self.classes + 1)
        }
        self._closed: list[tuple[int, list[Piece]]] = []
        self._room = self.capacity

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        remainder = Piece(doc_id, 0, len(token_ids), token_ids)
        while len(remainder.ids):
            size_class, length = self._place_for(len(remainder.ids))
            piece, remainder = remainder.cut(length)
            if size_class == self.classes:
                self._add_short(piece)
                continue
            # Copy the slice so that an open bin does not keep the whole batch in memory.
            self._open[size_class].append(piece._replace(ids=piece.ids.copy()))
            if len(self._open[size_class]) == size_class:
                self._close(size_class)

    def finish(self) -> None:
        for size_class in range(1, self.classes):
            while self._open[size_class]:
                self._add_short(self._open[size_class].pop())
        if self._open[self.classes]:
            self._close(self.classes)

    def take_closed(self) -> list[tuple[int, list[Piece]]]:
        closed_bins, self._closed = self._closed, []
        return closed_bins

    def _place_for(self, length: int) -> tuple[int, int]:
        """Return the size class for a piece of this length and the number of tokens to place in it."""
        for size_class in range(max(1, self.capacity // length), self.classes):
            fitted_length = min(length, self.capacity // size_class)
            if self._is_full(self.capacity - fitted_length * size_class):
                return size_class, fitted_length
        return self.classes, length

    def _add_short(self, remainder: Piece) -> None:
        while len(remainder.ids):
            if len(remainder.ids) > self._room and self._is_full(self._room):
                self._close(self.classes)
                self._room = self.capacity
            piece, remainder = remainder.cut(self._room)
            self._open[self.classes].append(piece._replace(ids=piece.ids.copy()))
            self._room -= len(piece.ids)

    def _is_full(self, remaining_capacity: int) -> bool:
        return remaining_capacity <= self.max_padding * self.capacity

    def _close(self, size_class: int) -> None:
        self._closed.append((size_class, self._open[size_class]))
        self._open[size_class] = []


def pack_sequences(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    classes: int = 20,
    max_padding: float = 0.02,
    plain_specials: bool = False,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: ``sequence_id``, ``size_class``, ``ids``, ``pieces``.

    Each ``text`` is encoded with the ``tokenizer`` file and terminated with ``end_id``; a null or empty text
    encodes to ``end_id`` alone. ``ids`` holds at most ``capacity`` little-endian uint32 token ids, without
    padding. Each piece records its ``doc_id``, its ``start`` in that document, its ``length``, the
    document's total token count (``doc_tokens``), and its ``offset`` in the sequence.

    Partitions are packed independently, so there is no shuffle and failed tasks can simply be retried.
    Sequence ids are unique but not consecutive. Rows with null or duplicate ids are packed too, and other
    columns are ignored. Empty input gives no sequences. For ``plain_specials`` see ``tokens.Encoder``.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer, plain_specials)
    settings = HarmonicPacker(capacity, min(classes, capacity), max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(
            settings.capacity, settings.classes, settings.max_padding
        )
        next_id = TaskContext.get().partitionId() << 32
        for bins in _iter_closed_bins(packer, batches):
            if bins:
                yield _build_sequence_batch(next_id, bins)
                next_id += len(bins)

    def _iter_closed_bins(
        packer: HarmonicPacker, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        for batch in batches:
            for chunk, token_ids, offsets in get_encoder().documents(
                batch["text"], end_id
            ):
                for doc_id, start, end in zip(
                    batch["doc_id"][chunk].to_pylist(), offsets, offsets[1:]
                ):
                    packer.add(doc_id, token_ids[start:end])
                yield packer.take_closed()
        packer.finish()
        yield packer.take_closed()

    texts_df = limit_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode ``sequences`` into one row per piece, with its fields, its ``ids``, and the sequence's id and class."""

    def with_ids(piece: Column) -> Column:
        byte_offset, byte_length = (
            (piece[name] * ID_BYTES).cast("int") for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", byte_offset + 1, byte_length))

    return sequences.select(
        "sequence_id", "size_class", inline(transform("pieces", with_ids))
    )


def _build_sequence_batch(
    first_id: int, bins: list[tuple[int, list[Piece]]]
) -> pa.RecordBatch:
    size_classes, pieces_by_bin = zip(*bins)
    doc_ids, starts, doc_tokens, token_ids = zip(
        *(piece for pieces in pieces_by_bin for piece in pieces)
    )
    piece_counts = np.array([len(pieces) for pieces in pieces_by_bin])
    lengths = np.array([len(ids) for ids in token_ids])
    piece_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    offsets_in_sequence = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    fields = [
        pa.array(values, pa.int64())
        for values in (doc_ids, starts, lengths, doc_tokens, offsets_in_sequence)
    ]
    token_buffer = np.concatenate(token_ids).astype("<u4", copy=False)
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(bins)),
            "size_class": pa.array(size_classes, pa.int32()),
            "ids": buffers_to_strings(
                token_buffer, token_offsets[piece_offsets] * ID_BYTES, pa.large_binary()
            ).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                piece_offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
            ),
        }
    )
