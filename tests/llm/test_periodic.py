import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import convolution, jobs, periodic
from wattloom.llm.words import WORD_PATTERN, split_words_with_end_marker


def reference_runs(words, min_words=24, min_repeats=3):
    """Find periodic runs by brute force, trying periods in ascending order so each run gets its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                runs.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def find_runs_per_text(texts, min_words=24, min_repeats=3):
    lengths = np.array([len(text) + 1 for text in texts])
    runs = periodic.find_runs_in_word_ids(
        np.concatenate([[*text, 0] for text in texts]), lengths, min_words, min_repeats
    )
    ends = np.cumsum(lengths).tolist()
    return [
        [
            (start - offset, length, period)
            for start, length, period in runs.T.tolist()
            if offset <= start < end
        ]
        for offset, end in zip([0, *ends], ends)
    ]


def random_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices(range(rng.choice([1, 2, 5])), k=rng.randint(1, 5))
    motif = (
        random_nested_repeats(rng, depth - 1)
        + random_nested_repeats(rng, rng.randrange(depth))[: rng.randint(0, 40)]
    )
    repeats = rng.choice([1, 2.9, 3, 3, 3.1, 4.5, 9 if depth == 1 else 3])
    noise = [rng.choices(range(3), k=rng.randint(0, 3)) for _ in range(2)]
    return noise[0] + (motif * 9)[: int(len(motif) * repeats)] + noise[1]


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\u00a0\x00aé字"), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    assert split_words_with_end_marker(pa.array(texts)).to_pylist() == [
        [*re.findall(WORD_PATTERN, text), ""] for text in texts
    ]


@pytest.mark.parametrize("length", [1, 2, 8, 32, 64, 1024])
@pytest.mark.parametrize("prime", convolution.PRIMES)
def test_sum_squared_differences_is_exact_modulo_prime(length, prime):
    values = np.random.default_rng(length).integers(
        -(1 << 25), 1 << 25, (3, 3 * length)
    )
    blocks = values[:, :length]
    windows = values[:, length:]
    sums = np.stack(
        [
            ((blocks - windows[:, i : i + length]) ** 2).sum(axis=1)
            for i in range(length)
        ],
        axis=1,
    )
    assert (
        convolution.sum_squared_differences(blocks, windows, prime) % prime
        == sums % prime * 2 * length % prime
    ).all()


def test_sum_divisible_by_only_some_primes_is_not_a_match():
    prime_a, prime_b = convolution.PRIMES[:2]
    windows = np.array(
        [[prime_a, 0, 0, 1], [0, 0, prime_a * prime_b // 1_000_000, 0], [5, 0, 0, 0]]
    )
    assert convolution.find_occurrences(np.zeros((3, 2), int), windows).tolist() == [
        [0, 1],
        [1, 0],
        [0, 1],
    ]


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (1, 3), (10, 4), (100, 3)])
def test_nested_and_overlapping_runs_match_reference(min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [
        [],
        [1],
        *(random_nested_repeats(rng, rng.randint(1, 4)) for _ in range(300)),
    ]
    expected = [reference_runs(text, min_words, min_repeats) for text in texts]
    assert (
        find_runs_per_text(texts, min_words, min_repeats) == expected
        and sum(map(len, expected)) > 100
    )


@pytest.mark.parametrize(
    "motif",
    [
        lambda q: list(range(q)),
        lambda q: [0] * (q - 1) + [1],
        lambda q: ([0, 1] * q)[:q],
    ],
)
def test_finds_minimum_length_runs_across_periods_and_phases(motif):
    rng, texts = random.Random(2), []
    for period in [*range(1, 70), 127, 128, 129, 255, 256, 257]:
        for shortfall in (0, 0, 0, 0, 1):
            phase = rng.randrange(period)
            run_words = (motif(period) * 25)[
                phase : phase + max(24, 3 * period) - shortfall
            ]
            texts.append([*range(1000, 1000 + rng.randrange(40)), *run_words])
    assert find_runs_per_text(texts) == [reference_runs(text) for text in texts]


def test_finds_periods_longer_than_max_block_size(monkeypatch):
    monkeypatch.setattr(convolution, "LONGEST_BLOCK", 16)
    texts = [random_nested_repeats(random.Random(seed), 4) for seed in range(30)]
    assert find_runs_per_text(texts) == [reference_runs(text) for text in texts]


def test_consecutive_duplicate_texts_do_not_form_a_run():
    assert find_runs_per_text([list(range(30))] * 10) == [[]] * 10


def test_long_repetitive_text_avoids_redundant_run_extension():
    motif = [0] * 99_999 + [1]
    inner_runs = [(start, 99_999, 1) for start in (0, 100_000, 200_000)]
    assert find_runs_per_text([motif * 3]) == [
        [inner_runs[0], (0, 300_000, 100_000), *inner_runs[1:]]
    ]


def test_summary_matches_reference_on_edge_case_rows(spark):
    rng = random.Random(3)
    periodic_texts = [
        " \n".join(f"wé{n}" for n in random_nested_repeats(rng, rng.randint(1, 4)))
        for _ in range(60)
    ]
    tied_text = "a b " * 12 + "x " + "c d e " * 12 + "y " + "f g " * 12
    texts = [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        tied_text,
        "A a " * 6 + "a " * 12,
        random_text(rng, 6000),
        random_text(rng, 700) * 4,
    ]
    rows = [*enumerate(texts), (5, tied_text), (5, tied_text), (None, tied_text)]
    assert_same_rows(
        jobs.summarize_periodic_runs(with_conflicting_columns(documents(spark, rows))),
        [
            reference_report(doc_id, re.findall(WORD_PATTERN, text or ""))
            for doc_id, text in rows
        ],
    )
    assert jobs.summarize_periodic_runs(documents(spark, [])).count() == 0


def test_find_runs_returns_runs_and_collapsed_text(spark):
    input_df = documents(spark, [(1, "Well,\n" + "buy now " * 12 + "buy it")])
    result_df = periodic.find_runs(
        input_df.withColumns({"runs": lit(0), "collapsed": lit(0)})
    )
    assert result_df.columns == [*input_df.columns, "runs", "collapsed"]
    expected_runs = [{"start": 1, "length": 25, "period": 2}]
    assert collect_rows(result_df.select("runs", "collapsed")) == [
        (expected_runs, "Well, buy now it")
    ]
    with pytest.raises(ValueError):
        periodic.find_runs(input_df, min_repeats=2)
