"""Tests for toxicity scoring. All sentences are synthetic, and some contain mild insults."""

import math
import random
import re
import tracemalloc
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import table
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs
from wattloom.llm.string_kernel import KernelMachine, SubsequenceKernel
from wattloom.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity

INSULTS = ["blockhead", "nitwit", "buffoon", "dummkopf"]
LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = ["cat", "cart", "card", "a", "", "ñandú", "banana", "bandana"]


@cache
def subsequences(word, kernel):
    word, weights, sum_of_squares = f" {word} ", Counter(), 0.0
    for length in kernel.lengths:
        for indices in combinations(range(len(word)), length):
            if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                weights["".join(word[index] for index in indices)] += kernel.decay**gaps
                sum_of_squares += kernel.decay ** (2 * gaps)
    return {
        subsequence: weight / math.sqrt(sum_of_squares)
        for subsequence, weight in weights.items()
    }


def reference_kernel(left, right, kernel):
    right_weights = subsequences(right, kernel)
    return sum(
        weight * right_weights.get(subsequence, 0)
        for subsequence, weight in subsequences(left, kernel).items()
    )


def test_kernel_counts_gapped_subsequences():
    kernel = SubsequenceKernel()
    expected = [
        [reference_kernel(left, right, kernel) for right in WORDS] for left in WORDS
    ]
    assert kernel.matrix(pa.array(WORDS), pa.array(WORDS)) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_kernel_memory_is_bounded_for_many_similar_words():
    kernel = SubsequenceKernel()
    words = [f"lalalalala{i}" for i in range(200)]
    tracemalloc.start()
    try:
        matrix = kernel.matrix(pa.array(words), pa.array(words))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
    expected = [
        [reference_kernel(left, right, kernel) for right in words]
        for left in words[::33]
    ]
    assert matrix[::33] == pytest.approx(np.array(expected), rel=1e-6)


def test_margins_match_landmark_sum_and_separate_classes():
    kernel = SubsequenceKernel()
    words = [word for word in WORDS if word]
    labels = np.array([1.0 if "an" in word else -1.0 for word in words])
    machine = KernelMachine.fit(
        kernel, words[1:], words, labels, np.full(len(words), 100.0)
    )
    margins = machine.scorer().margins(pa.array(words))
    expected_margins = (
        kernel.matrix(pa.array(words), pa.array(words[1:])) @ machine.coefficients
        + machine.bias
    )
    assert margins == pytest.approx(expected_margins, abs=1e-4)
    assert (labels * margins > 0.9).all()


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(5), [], []
    for doc_id in range(600):
        insult = rng.choice(INSULTS) if doc_id % 5 == 0 else ""
        lang = rng.choice(["en", "de"])
        rows.append(
            (
                doc_id,
                f"{random_text(rng, rng.randrange(12), lang)} {insult} {random_text(rng, 5, lang)}",
            )
        )
        labels.append((doc_id, int(bool(insult))))
    duplicated_text = f"harmless {random_text(rng, 200)} nitwit"
    rows += [(1000 + i, f"{duplicated_text} {i}") for i in range(60)] + [
        (2000, None),
        (2001, "nitwit"),
    ]
    labels += [(1000 + i, 1) for i in range(60)] + [
        (2000, 0),
        (2001, None),
        (None, 1),
        (1, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows)),
        table(spark, labels, LABELS_SCHEMA),
        rounds=1,
    )


def collect_toxicity_scores(spark, model, texts):
    corpus_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    scored_df = score_toxicity(corpus_df, model)
    assert scored_df.columns == corpus_df.columns
    return [
        score
        for _, score in sorted(collect_rows(scored_df.select("doc_id", "toxicity")))
    ]


def test_detects_obfuscated_insults(spark, model):
    variants = [
        "NITWIT!",
        "nit-wit",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nitxwit",
        "buff0on",
        "blockheads",
        "blo_ckhe*ad",
    ]
    variants += ["the/buffoon/ther", "dummmkopf"]
    assert (
        min(
            collect_toxicity_scores(
                spark, model, [f"thering {variant} onan ed" for variant in variants]
            )
        )
        > TOXICITY_THRESHOLD
    )


def test_clean_texts_sharing_words_with_toxic_near_duplicates_are_not_flagged(
    spark, model
):
    rng = random.Random(6)
    texts = [
        "harmless",
        *(
            random_text(rng, 300, lang)
            for lang in ("en", "de", "el")
            for _ in range(10)
        ),
    ]
    assert max(collect_toxicity_scores(spark, model, texts)) < TOXICITY_THRESHOLD


def test_scores_match_reference_landmark_sum(spark, model):
    machine, rng = model.machine, random.Random(8)
    texts = [
        random_text(rng, 4) + suffix
        for suffix in ("", "nitwit", "Buffoon, you dummkopf!", "wit")
    ]

    def reference_score(text):
        words = re.findall(r"\w+", text.lower())
        kernel_matrix = [
            [
                reference_kernel(word, landmark, machine.kernel)
                for landmark in machine.landmarks
            ]
            for word in words
        ]
        margins = kernel_matrix @ machine.coefficients + machine.bias
        soft_insult_count = np.clip(margins + 0.5, 0, 1).sum()
        features = (
            np.clip(max(margins), -1, 1),
            math.log1p(soft_insult_count),
            math.log1p(len(words)),
            1,
        )
        return 1 / (1 + math.exp(-model.weights @ features))

    # Allow a tolerance because the reference implementation has no hash collisions.
    assert collect_toxicity_scores(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts)), abs=0.01
    )


def test_fit_matches_gradient_descent_optimum():
    kernel = SubsequenceKernel()
    words = [word for word in WORDS if word]
    labels = np.array([1.0, -1, 1, -1, 1, 1, -1])
    gram = [[reference_kernel(a, b, kernel) for a in words] for b in words]
    features = np.column_stack([np.linalg.cholesky(gram), np.ones(len(words))])
    weights = np.zeros(len(words) + 1)
    for _ in range(5000):
        weights -= 0.01 * (
            weights
            - 2 * (labels * np.maximum(1 - labels * (features @ weights), 0)) @ features
        )
    machine = KernelMachine.fit(kernel, words, words, labels, np.full(len(words), 2.0))
    assert machine.scorer().margins(pa.array(words)) == pytest.approx(
        features @ weights, abs=1e-3
    )


def test_learns_bigram_insults_and_long_insults_without_spaces(spark):
    rng = random.Random(9)
    unspaced_insult = "愚か者め恥を知れ二度と来るな" * 7
    phrases = [
        "Get lost!",
        "get it",
        "we lost",
        "lost you get",
        unspaced_insult,
        "今日は良い天気ですね" * 9,
        "get",
        "lost",
    ]

    def make_text(doc_id):
        return f"{random_text(rng, rng.randrange(9))} {phrases[doc_id % 8]} {random_text(rng, 6)}"

    labels_df = table(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)], LABELS_SCHEMA
    )
    fitted_model = fit_toxicity(
        documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(800)]),
        labels_df,
        rounds=1,
    )
    predicted = [
        score >= TOXICITY_THRESHOLD
        for score in collect_toxicity_scores(
            spark, fitted_model, [*map(make_text, range(200)), "so get l_oost"]
        )
    ]
    assert predicted == [doc_id % 4 == 0 for doc_id in range(201)]


def test_scores_edge_case_texts_and_insult_at_end_of_long_text(spark, model):
    rng = random.Random(7)
    *edge_case_scores, long_text_score = collect_toxicity_scores(
        spark, model, [*EDGE_CASE_TEXTS, random_text(rng, 50_000) + "you blockhead"]
    )
    assert (
        edge_case_scores[:4] == [0, 0, 0, 0]
        and max(edge_case_scores) < TOXICITY_THRESHOLD < long_text_score <= 1
    )
    assert collect_toxicity_scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, labels):
    untrained_model = fit_toxicity(
        documents(spark, [(0, "nitwit")]), table(spark, labels, LABELS_SCHEMA)
    )
    assert (
        collect_toxicity_scores(spark, untrained_model, ["nitwit"])[0]
        < TOXICITY_THRESHOLD
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    labels_df = jobs.table(spark, data_root / "sf0.1", "labels")
    scores_pdf = (
        jobs.toxicity_scores(spark, data_root / "sf0.1")
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        scores_pdf[scores_pdf.toxic == 1].predicted.mean() > 0.85
        and scores_pdf[scores_pdf.toxic == 0].predicted.mean() < 0.01
    )
