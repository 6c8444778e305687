"""Utilities for processing Arrow batches of text in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to 8 MB unless it is already configured, and return ``df`` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    return df


def sanitize_text(column: str) -> Column:
    """Make text safe to decode in Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert ``strings_to_buffers``. ``data_type`` must be large string or large binary."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, e.g. lengths ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_rows`` rows."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.concat_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffered)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordCache:
    """LRU cache that memoises an expensive per-word function for the ``capacity`` most recently used words."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_500_000
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)
        self._last_seen = np.empty(0, np.int32)
        self._calls = 0

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.large_string()).dictionary_encode()
        distinct_words = encoded.dictionary
        self._calls += 1
        self._make_room(len(distinct_words))

        # Build the hash table from the batch's words and probe it with the cached words to keep the table small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        self._last_seen[hits] = self._calls

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._last_seen = np.concatenate(
            [self._last_seen, np.full(len(new_words), self._calls, np.int32)]
        )
        return self._values.take(cache_indices).take(encoded.indices)

    def _make_room(self, num_words: int) -> None:
        if len(self._words) + num_words > self._capacity:
            most_recent = np.argsort(-self._last_seen, kind="stable")[
                : max(0, self._capacity * 7 // 8 - num_words)
            ]
            self._words, self._values = self._words.take(
                most_recent
            ), self._values.take(most_recent)
            self._last_seen = self._last_seen[most_recent]
