"""Detection and collapsing of periodic runs (tandem repeats): word sequences that repeat back to back.

A run with at least three repeats of period q matches itself, shifted by q, over at least 2q words. So if a text is
split into blocks of at most q words, some full block recurs q words later. Blocks of 8, 16, 32, ... words are matched
by convolution against the windows that follow them, and each match is extended word by word in both
directions. A text of n words takes O(n log^2 n) time and O(n) memory, however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, get, when

from wattloom.llm import convolution
from wattloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    sanitize_text,
    chunk_texts,
)
from wattloom.llm.words import split_words_with_end_marker

_RUN_BYTES = 1 << 20
_RUN_FIELDS = ["start", "length", "period"]


def find_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add the periodic ``runs`` of each ``text`` and its ``collapsed`` form, overwriting columns with those names.

    A run is a maximal span of at least ``min_words`` words that repeats its smallest period at least
    ``min_repeats`` times. Each has a ``start``, ``length`` and ``period``, measured in words. Runs are
    sorted by start, then period, and may overlap or nest. ``collapsed`` drops every word after the first
    period of a run and joins the remaining words with single spaces.

    Words are compared exactly. A null text is treated as empty: it has no runs and collapses to "". Each row is
    searched in full and independently, so there is no shuffle, duplicates are kept, and empty input stays empty.
    """
    if min_repeats < 3 or min_words < 1:
        raise ValueError("a run has at least one word and repeats at least three times")

    @arrow_udf(
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    def detect_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_and_collapse_runs(texts[chunk], min_words, min_repeats)
                for chunk in chunk_texts(texts, _RUN_BYTES)
            ]
        )

    runs_df = limit_arrow_batch_size(documents).withColumn(
        "runs", detect_runs(sanitize_text("text"))
    )
    return runs_df.withColumns(
        {name: col("runs")[name] for name in ("runs", "collapsed")}
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_runs_in_word_ids(
    words: np.ndarray, lengths: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return all runs as a 3 x n array with rows start, length and period.

    ``words`` holds the concatenated word ids of texts with the given ``lengths``. The last position of each
    text is an end marker, which is replaced with a unique sentinel so that no run crosses a text boundary.
    """
    words = words.astype(np.int64)
    text_word_counts = np.repeat(lengths - 1, lengths)
    words[np.cumsum(lengths) - 1] = -1 - np.arange(len(lengths))
    runs_by_scale = [np.empty((3, 0), np.int64)]
    for block_size, gap in _search_scales(
        int(lengths.max()) - 1, min_words, min_repeats
    ):
        positions = np.flatnonzero(
            text_word_counts >= max(min_words, min_repeats * gap)
        )
        start, length, period = _find_maximal_repeats(words[positions], block_size, gap)
        is_run = length >= np.maximum(min_words, min_repeats * period)
        runs_by_scale.append(
            np.stack([positions[start[is_run]], length[is_run], period[is_run]])
        )

    # Multiples of a run's period give the same span, so deduplicate and keep the smallest period.
    runs = np.concatenate(runs_by_scale, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], axis=1, prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    words = split_words_with_end_marker(texts)
    offsets = words.offsets.to_numpy()
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    start, length, period = find_runs_in_word_ids(
        word_ids, np.diff(offsets), min_words, min_repeats
    )

    start_in_text = start - offsets[np.searchsorted(offsets, start, "right") - 1]
    runs = pa.StructArray.from_arrays([start_in_text, length, period], _RUN_FIELDS)
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(word_ids))
        for positions in (start + period, start + length)
    )
    keep_mask = np.cumsum(start_counts - end_counts) == 0
    keep_mask[offsets[1:] - 1] = False
    collapsed_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.values.filter(keep_mask)
    )
    runs_by_text = pa.ListArray.from_arrays(np.searchsorted(start, offsets), runs)
    return pa.StructArray.from_arrays(
        [runs_by_text, pc.binary_join(collapsed_words, " ")], ["runs", "collapsed"]
    )


def _search_scales(
    max_text_length: int, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int]]:
    """Yield (block size, gap to the search window) pairs, each covering periods in ``[gap, gap + block_size)``.

    Periods shorter than the first block are found too, because ``min_words`` makes their runs long enough.
    """
    min_match_length = min_words - min_words // min_repeats
    block_size = 1 << (((min_match_length + 1) // 2).bit_length() - 1)
    gap = 0
    while max(min_words, min_repeats * gap) <= max_text_length:
        block_size = min(max(block_size, gap), convolution.LONGEST_BLOCK)
        yield block_size, gap
        gap += block_size


def _find_maximal_repeats(
    words: np.ndarray, block_size: int, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of maximal repeats, a superset of the runs at this scale."""
    n_blocks = (len(words) - gap) // block_size
    sentinels = words.min() - 1 - np.arange(block_size + 1)
    words = np.concatenate([sentinels[:1], words, sentinels[1:]])
    blocks = words[: n_blocks * block_size].reshape(n_blocks, block_size)
    matches = convolution.find_occurrences(
        blocks,
        sliding_window_view(words[gap:], 2 * block_size)[::block_size][:n_blocks],
    )
    if gap == 0:
        matches[:, 0] = False
    seeds, period = _find_seeds(words, matches, gap)
    left_length = _match_lengths(words, seeds - 1, period, -1)
    right_length = block_size + _match_lengths(words, seeds + block_size, period, 1)
    return seeds - left_length - 1, left_length + right_length + period, period


def _find_seeds(
    words: np.ndarray, matches: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and distances of the seed matches to extend, at most three per block.

    When consecutive blocks recur at the same distance, only the first is needed. A block that occurs more than twice
    in its window is itself periodic, as is the span containing its occurrences. A longer period must align
    the starts or the ends of these two periodic spans, which leaves two candidate distances besides the nearest.
    """
    block_size = matches.shape[1]
    is_seed = matches.copy()
    is_seed[1:] &= ~matches[:-1]
    rows = np.unique(np.flatnonzero(is_seed) // block_size)
    rows = rows[matches[rows].sum(axis=1) > 2]
    nearest = matches[rows].argmax(axis=1)
    farthest = block_size - 1 - matches[rows, ::-1].argmax(axis=1)
    block_period = (farthest - nearest) // (matches[rows].sum(axis=1) - 1)
    block_start = rows * block_size
    match_start = rows * block_size + gap + nearest
    start_aligned = (
        nearest
        + _match_lengths(words, block_start - 1, block_period, -1)
        - _match_lengths(words, match_start - 1, block_period, -1)
    )
    end_aligned = (
        nearest
        + _match_lengths(words, match_start, block_period, 1)
        - _match_lengths(words, block_start, block_period, 1)
    )
    is_seed[rows] &= (
        np.arange(block_size)
        == np.stack([nearest, start_aligned, end_aligned])[:, :, None]
    ).any(axis=0)
    rows, offsets = np.divmod(np.flatnonzero(is_seed), block_size)
    return rows * block_size, gap + offsets


def _match_lengths(
    words: np.ndarray, starts: np.ndarray, distance: np.ndarray, direction: int
) -> np.ndarray:
    """Count the consecutive words, from each of ``starts`` in ``direction``, that equal those ``distance`` ahead."""
    lengths = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    n_compared = 0
    width = 8
    while len(active):
        positions = starts[active, None] + direction * np.arange(
            n_compared, n_compared + width
        )
        mismatches = words.take(positions, mode="clip") != words.take(
            positions + distance[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch]
        n_compared = n_compared + width
        width = 2 * width
    return lengths
