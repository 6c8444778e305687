import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import settings
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    documents,
    encode_token_ids,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs, token_store
from wattloom.llm.tokens import tokenizer_path


def expected_rows(rows):
    encoded = [
        (doc_id, np.array(encode_token_ids(text, BYTE_BPE, 2), "<u4"))
        for doc_id, text in rows
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, start, ids.tobytes()) for (doc_id, ids), start in zip(encoded, starts)
    ]


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    ids = np.array([0x04030201, 0xFFFFFFFF, 2])
    assert token_store.to_planes(ids, 8).tolist() == [
        [1, 255, 2],
        [2, 255, 0],
        [3, 255, 0],
        [4, 255, 0],
    ]
    assert token_store.to_planes(ids, 1)[:3].tolist() == [
        [0b11000000],
        [0b01100000],
        [0b01000000],
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_range_reads_decompress_only_overlapping_chunks(plane_bits):
    ids = np.random.default_rng(0).integers(2**32, size=1001, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = token_store.PlaneWriter(sink, 100, plane_bits, 3)
    writer.add(np.array([7, 8]), ids[:450], np.array([0, 1, 450]))
    writer.add(np.array([9]), ids[450:], np.array([0, 551]))
    writer.finish()
    # Corrupt the first frame: only reads of the first chunk should fail.
    corrupted = bytearray(sink.getvalue().to_pybytes())
    corrupted[12] ^= 1
    reader = token_store.PlaneReader(pa.BufferReader(bytes(corrupted)))
    assert (reader.doc_ids.tolist(), reader.starts.tolist()) == (
        [7, 8, 9],
        [0, 1, 450, 1001],
    )
    for start, stop in [(100, 1001), (100, 200), (199, 201), (1000, 1001), (300, 300)]:
        assert np.array_equal(reader.read(start, stop), ids[start:stop])
    with pytest.raises(Exception, match="decompress"):
        reader.read(0, 1)
    with pytest.raises(ValueError):
        token_store.PlaneReader(pa.BufferReader(bytes(corrupted[:-1])))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, plane_bits):
    rng = random.Random(12)
    path = str(tmp_path / "a store")
    rows = [
        (10 * n - 50, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, random_text(rng, 30_000), *["same"] * 40]
        )
    ]
    rows += [(2**62, "a"), (2**62, "a"), (2**62, "b")]
    corpus_df = with_conflicting_columns(
        documents(spark, [*rows[::-1], (None, "no id")])
    )
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, small_batch_conf):
        token_store.write_tokens(
            corpus_df, path, tokenizer_path(BYTE_BPE), 2, 1000, plane_bits, file_ids=5
        )
    # Simulate an orphaned partial file from a failed task attempt.
    (tmp_path / "a store/part-000000-000-lost.planes").write_bytes(b"half")

    assert token_store.read_manifest(spark, path).count() > 8
    assert_same_rows(token_store.read_tokens(spark, path), expected_rows(rows))
    with pytest.raises(FileExistsError):
        token_store.write_tokens(corpus_df, path, tokenizer_path(BYTE_BPE), 2)


def test_empty_table_round_trips(spark, tmp_path):
    token_store.write_tokens(
        documents(spark, []), str(tmp_path / "store"), tokenizer_path(BYTE_BPE), 2
    )
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0


def test_stored_tokens_match_reference_on_sample_documents(spark, data_root):
    rows = sorted(
        collect_rows(
            jobs.table(spark, data_root / "sf0.001", "documents").select(
                "doc_id", "text"
            )
        )
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected_rows(rows)
    ]
    assert_same_rows(jobs.stored_tokens(spark, data_root / "sf0.001"), expected)
