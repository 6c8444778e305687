"""Corpus pipeline tests on synthetic data, with a mild insult injected into some documents to mark them as toxic."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import table
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    encode_token_ids,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs, simhash
from wattloom.llm.__main__ import main
from wattloom.session import materialize

CLEAN = range(200)
TOXIC = range(200, 260)
COPIES = range(300, 320)
WORDLESS = range(400, 403)


def write(spark, folder, rows, labels):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the data directory, the input DataFrame and each stage's output."""
    rng, texts = random.Random(13), {}
    for doc_id in [*CLEAN, *TOXIC]:
        lang = ["en", "de"][doc_id % 2]
        texts[doc_id] = (
            random_text(rng, 40, lang)
            + "nitwit " * (doc_id in TOXIC)
            + random_text(rng, 9, lang),
            lang,
        )
    texts[0] = (random_text(rng, 8000), "en")
    texts |= {doc_id: (texts[0][0] + "on" * (doc_id % 2), None) for doc_id in COPIES}
    texts |= {
        doc_id: (text, "en") for doc_id, text in zip(WORDLESS, [None, "", "12 ?"])
    }
    rows = [
        (doc_id, text, lang, ["a", "b", "b", "c", None][doc_id % 5])
        for doc_id, (text, lang) in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 3]
    folder = write(spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[1]], labels)

    outputs = {
        "folder": folder,
        "input": (docs_df := spark.read.parquet(f"{folder}/documents.parquet")),
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = materialize(stage(spark, docs_df, folder), name)
    return outputs


def ids(rows):
    return Counter(doc_id for (doc_id,) in collect_rows(rows.select("doc_id")))


def test_each_filter_drops_only_targeted_documents(results):
    assert set(ids(results["toxicity"])) == {*CLEAN, *COPIES, *WORDLESS}
    assert set(ids(results["language"])) == {*CLEAN, *COPIES}
    assert ids(results["near_duplicates"]) == Counter(CLEAN)


def test_stages_before_packing_preserve_schema_and_values(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            results[name].dtypes == results["input"].dtypes
            and results[name].subtract(results["input"]).isEmpty()
        )


def test_mixing_resamples_documents_and_packing_keeps_all_tokens(results):
    doc_counts = ids(results["mixing"])
    assert set(doc_counts) < set(CLEAN) and 1 < max(doc_counts.values()) <= 3
    token_counts = Counter()
    for doc_id, text in collect_rows(results["mixing"].select("doc_id", "text")):
        token_counts[doc_id] += len(encode_token_ids(text, WORD_BPE, 1))
    assert (
        dict(collect_rows(results["packing"].groupBy("doc_id").sum("length")))
        == token_counts
    )


def test_deduplication_matches_with_and_without_broadcast(results):
    no_broadcast_df = simhash.drop_near_duplicates(
        results["language"], most_broadcast=0
    )
    assert_same_rows(
        no_broadcast_df.select("doc_id", "text"),
        collect_rows(results["near_duplicates"].select("doc_id", "text")),
    )


def test_slot_and_epoch_distinguish_repeated_documents(results):
    deduped_df = results["near_duplicates"]
    schedule = sorted(
        collect_rows(
            jobs.build_source_mix(deduped_df)
            .scheduled(deduped_df)
            .select("row.doc_id", "slot", "epoch")
        )
    )
    expected = [
        (doc_id, epoch)
        for doc_id, count in sorted(ids(results["mixing"]).items())
        for epoch in range(count)
    ]
    assert [(doc_id, epoch) for doc_id, _, epoch in schedule] == expected


def test_packed_output_contains_expected_token_ids(results):
    token_ids = {
        doc_id: encode_token_ids(text, WORD_BPE, 1)
        for doc_id, text in collect_rows(results["mixing"].select("doc_id", "text"))
    }
    for doc_id, start, length, packed in collect_rows(
        results["packing"].select("doc_id", "start", "length", "ids")
    ):
        assert (
            np.frombuffer(packed, "<u4").tolist()
            == token_ids[doc_id][start : start + length]
        )


@pytest.mark.parametrize(
    "stage, wordless, repeated, nameless",
    [
        ("toxicity", 3, 2, 1),
        ("language", 0, 2, 1),
        ("near_duplicates", 1, 1, 0),
        ("mixing", 0, 1, 0),
        ("packing", 3, 2, 1),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, results, stage, wordless, repeated, nameless
):
    rng = random.Random(14)
    duplicate_row = (50, random_text(rng, 30), "en")
    null_id_row = (None, random_text(rng, 30), "en")
    rows = [
        *((doc_id, text, "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        null_id_row,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (51, random_text(rng, 30_000))])
    )
    output_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, results["folder"])
    counts = ids(output_df.filter("start = 0") if stage == "packing" else output_df)
    assert (
        counts[0] + counts[1] + counts[2],
        counts[50],
        counts[None],
        counts[51],
    ) == (wordless, repeated, nameless, 1)


def test_cli_runs_job_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wattloom.llm.__main__.drop_scratch", lambda spark: None)
    folder = write(spark, tmp_path, [(1, "same"), (2, "same"), (3, "other")], [])
    main(["document_fingerprints", "--data", folder, "--output", f"{folder}/result"])
    assert (
        spark.read.parquet(f"{folder}/result").select("fingerprint").distinct().count()
        == 2
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
