import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, unhex

from tests import builders
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    encode_token_ids,
    reference_component_ids,
)
from wattloom.llm import graph, tokens
from wattloom.llm.batches import (
    WordCache,
    sanitize_text,
    strings_to_buffers,
    chunk_by_size,
)
from wattloom.llm.ordering import with_prefix_sum


@pytest.mark.parametrize("start", [0, 1, 8, 13, 19])
def test_strings_to_buffers_handles_sliced_arrays(start):
    texts = [f"é{number}" * (number % 3) for number in range(20)]
    data, offsets = strings_to_buffers(pa.array(texts)[start:])
    assert [
        data[low:high].tobytes().decode() for low, high in zip(offsets, offsets[1:])
    ] == texts[start:]


def test_chunks_cover_all_items_and_isolate_oversized_items():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)
    ] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_word_cache_stays_correct_after_eviction():
    cache_misses, rng = [], random.Random(0)

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, capacity=40)
    for _ in range(30):
        words = ["always", *("x" * rng.randrange(200) for _ in range(10))]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses.count("always") == 1 and len(cache._words) <= 40


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert collect_rows(invalid_df.select(sanitize_text("text"))) == [("a\ufffdb",)]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def named_encoder(request):
    return request.param, tokens.Encoder(
        Path(tokens.tokenizer_path(request.param)).read_text()
    )


def encode_texts(encoder, texts):
    chunks = encoder.documents(pa.array(texts, pa.string()), 7)
    return [
        ids[low:high].tolist()
        for _, ids, offsets in chunks
        for low, high in zip(offsets, offsets[1:])
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [
        *"ab Z.,'\n\t\r1éΣ×字\u00a0\u2003\x85\x1c\u0301",
        " ",
        "'ll",
        *filter(None, EDGE_CASE_TEXTS[:-1]),
    ]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.characters(codec="utf-8")).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert encoder.by_words
    assert encode_texts(encoder, texts) == [
        encode_token_ids(text, name, 7) for text in texts
    ]


def test_special_token_in_text_encodes_to_its_id_unless_plain_specials_is_set():
    tokenizer_json = Path(tokens.tokenizer_path(BYTE_BPE)).read_text()
    texts = ["a <|endoftext|> b"]
    assert encode_texts(tokens.Encoder(tokenizer_json), texts) == [
        [64, 220, 50256, 275, 7]
    ]
    assert (
        50256
        not in encode_texts(tokens.Encoder(tokenizer_json, plain_specials=True), texts)[
            0
        ]
    )


def test_encodes_batch_spanning_multiple_chunks(named_encoder, monkeypatch):
    name, encoder = named_encoder
    monkeypatch.setattr(tokens, "_RUN_BYTES", 100)
    texts = [f"text number {number}." for number in range(50)]
    assert encode_texts(encoder, texts) == [
        encode_token_ids(text, name, 7) for text in texts
    ]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(tokens.tokenizer_path(BYTE_BPE)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokens.Encoder(json.dumps(tokenizer_config))
    assert not encoder.by_words
    assert encode_texts(encoder, ["one, two."]) == [
        encode_token_ids(" one, two.", BYTE_BPE, 7)
    ]


def test_prefix_sum_accumulates_across_buckets_within_each_key(spark):
    df = spark.range(100).select("id", (col("id") % 3).alias("key"))
    totals_df = with_prefix_sum(
        df, ["key"], floor(col("id") / 7), ["id"], col("id"), "before"
    )
    assert_same_rows(
        totals_df.select("id", "before"),
        [(n, sum(range(n % 3, n, 3))) for n in range(100)],
    )


def test_labels_components_of_path_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(600)] + [(5000, n) for n in range(4000, 4400)]
    edges += [(-1, -1), (-(2**63), 2**63 - 1)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(400)
    ]
    with builders.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(
            collect_rows(
                graph.label_components_by_min_node(
                    builders.table(spark, edges, "a long, b long").repartition(4)
                )
            )
        )
    assert actual == reference_component_ids(
        {node for edge in edges for node in edge}, edges
    )
