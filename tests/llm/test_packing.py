import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    encode_token_ids,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs
from wattloom.llm.packing import HarmonicPacker, pack_sequences, unpack_sequences
from wattloom.llm.tokens import tokenizer_path


def pack_lengths(lengths, capacity, classes, max_padding):
    packer = HarmonicPacker(capacity, classes, max_padding)
    for doc_id, length in enumerate(lengths):
        packer.add(doc_id, np.arange(length))
    packer.finish()
    return packer.take_closed()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 400)),
    st.integers(12, 130),
    st.integers(1, 12),
    st.sampled_from([0, 0.02, 0.3]),
)
def test_bins_respect_size_class_and_max_padding(
    lengths, capacity, classes, max_padding
):
    bins = pack_lengths(lengths, capacity, classes, max_padding)
    ids_by_doc = defaultdict(list)
    for bin_number, (size_class, pieces) in enumerate(bins, 1):
        sizes = [len(piece.ids) for piece in pieces]
        assert 0 < min(sizes) and sum(sizes) <= capacity
        assert (
            bin_number == len(bins) or capacity - sum(sizes) <= max_padding * capacity
        )
        if size_class < classes:
            assert len(sizes) == size_class and all(
                capacity // size >= size_class for size in sizes
            )
        for piece in pieces:
            assert piece.ids[0] == piece.start
            ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert {doc_id: sorted(ids) for doc_id, ids in ids_by_doc.items()} == {
        n: [*range(k)] for n, k in enumerate(lengths)
    }


def test_high_max_padding_gives_standard_harmonic_packing_without_splits():
    bins = pack_lengths([60, 40, 30, 45, 26, 33, 99], 100, 4, 0.5)
    assert [(k, [len(piece.ids) for piece in pieces]) for k, pieces in bins] == [
        (1, [60]),
        (2, [40, 45]),
        (3, [30, 26, 33]),
        (1, [99]),
    ]


def test_packs_each_token_of_edge_case_rows_once_without_shuffle(spark):
    rng = random.Random(3)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 20_000),
                *(random_text(rng, n) for n in range(60)),
            ]
        )
    ]
    rows += [rows[5], (None, "no id")]
    corpus_df = with_conflicting_columns(documents(spark, rows)).cache()
    sequences_df = pack_sequences(
        corpus_df, tokenizer_path(WORD_BPE), 1, capacity=128, classes=8
    )
    assert (
        "Exchange"
        not in sequences_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("InMemory")[0]
    )

    token_counts = Counter()
    sequence_lengths = Counter()
    for piece in (
        unpack_sequences(sequences_df).orderBy("sequence_id", "offset").collect()
    ):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.length == len(ids)
        sequence_lengths[piece.sequence_id] += piece.length
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, piece.start + n, token_id)
            for n, token_id in enumerate(ids)
        )
    encoded = [(doc_id, encode_token_ids(text, WORD_BPE, 1)) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), n, token_id)
        for doc_id, ids in encoded
        for n, token_id in enumerate(ids)
    )
    assert (
        max(sequence_lengths.values()) <= 128
        and sum(size < 126 for size in sequence_lengths.values()) <= 3
    )
    corpus_df.unpersist()


def test_empty_input_and_invalid_max_padding(spark):
    assert (
        pack_sequences(documents(spark, []), tokenizer_path(WORD_BPE), 1).count() == 0
    )
    with pytest.raises(ValueError):
        pack_sequences(documents(spark, []), tokenizer_path(WORD_BPE), 1, max_padding=1)


def test_packing_job_on_sample_data(spark, data_root):
    texts = collect_rows(
        jobs.table(spark, data_root / "sf0.001", "documents").select("doc_id", "text")
    )
    ids_by_doc = {
        doc_id: np.array(encode_token_ids(text, WORD_BPE, 1), "<u4")
        for doc_id, text in texts
    }
    pieces = jobs.packed_pieces(spark, data_root / "sf0.001").collect()
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})
    )
