import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs, language
from wattloom.llm.language import NGramFeaturizer, fit_languages, identify_languages


def reference_ngrams(text):
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(10)
    return [
        (random_text(rng, 12, lang), lang)
        for lang, count in zip(SYLLABLES, (12, 6, 3))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    rows = [
        (n, *example) for n, example in enumerate([*examples, ("unlabelled", None)])
    ]
    return fit_languages(
        with_conflicting_columns(documents(spark, rows)), NGramFeaturizer(bits=22)
    )


def test_scores_match_reference_naive_bayes(examples, model):
    counts = {
        lang: sum(
            (reference_ngrams(text) for text, label in examples if label == lang),
            Counter(),
        )
        for lang in SYLLABLES
    }
    vocabulary = set().union(*counts.values())

    def logit(text, lang):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        ngrams = [
            ngram for ngram in reference_ngrams(text).elements() if ngram in vocabulary
        ]
        log_probs = [math.log((counts[lang][ngram] + 0.1) / total) for ngram in ngrams]
        return sum(log_probs) / 4 + math.log(
            sum(label == lang for _, label in examples)
        )

    texts = ["in", "Ein, 12 th!", "ü ly", "κα ing", "qqq"]
    for text, predicted, score in zip(texts, *model.predict(pa.array(texts))):
        odds = {lang: math.exp(logit(text, lang)) for lang in SYLLABLES}
        assert predicted.as_py() == max(odds, key=odds.get)
        assert score == pytest.approx(max(odds.values()) / sum(odds.values()), rel=1e-3)


def test_ngram_counts_are_independent_of_block_and_chunk_size(monkeypatch):
    def count_ngrams(texts):
        blocks = NGramFeaturizer().of(pa.array(texts))
        return Counter(
            (row, column)
            for rows, offsets, columns in blocks
            for row, row_columns in zip(rows.tolist(), np.split(columns, offsets[1:]))
            for column in row_columns.tolist()
        )

    texts = ["", "one two", *(random_text(random.Random(n), n) for n in range(20))]
    unchunked_counts = count_ngrams(texts)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    monkeypatch.setattr(language, "_RUN_BYTES", 50)
    assert count_ngrams(texts) == unchunked_counts


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        "12 34",
        random_text(rng, 20_000, "en") + random_text(rng, 40_000, "de"),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*enumerate(texts), (0, None)]))
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == [*docs_df.columns, "lang_score"]
    actual = sorted(
        collect_rows(predictions_df.select("doc_id", "lang_pred", "lang_score"))
    )
    undetermined = [(n, score) for n, lang, score in actual if lang == "und"]
    assert undetermined == [(n, 0) for n in (0, 0, 1, 2, 3, len(EDGE_CASE_TEXTS))]
    assert actual[-1][1:] == ("de", 1) and all(
        0 <= score <= 1 for _, _, score in actual
    )


def test_handles_empty_training_set_ties_and_too_many_languages(spark):
    empty_model = fit_languages(documents(spark, []))
    assert collect_rows(
        identify_languages(documents(spark, [(0, "a")]), empty_model).select(
            "lang_pred"
        )
    ) == [("und",)]
    assert identify_languages(documents(spark, []), empty_model).count() == 0
    tied_df = documents(
        spark, [(0, "same", "b"), (1, "same", "a"), (2, None, "a"), (3, None, "b")]
    )
    predicted, scores = fit_languages(tied_df).predict(pa.array(["same"]))
    assert (predicted.to_pylist(), scores.tolist()) == (["a"], [0.5])
    with pytest.raises(ValueError):
        fit_languages(tied_df, max_languages=1)


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    labels_df = jobs.table(spark, data_root / "sf0.01", "documents").select(
        "doc_id", "lang"
    )
    held_out_pdf = (
        jobs.document_languages(spark, data_root / "sf0.01")
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
    )
