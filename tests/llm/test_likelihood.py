import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftright

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wattloom.llm import jobs, key_tables, ppm
from wattloom.llm.likelihood import score_texts
from wattloom.llm.unigrams import fit_unigrams

END_SYMBOL = "end"


def tokens(text):
    return [*(text or "").encode().lower().split(), END_SYMBOL]


class ReferencePPM:
    """Reference implementation of prediction by partial matching (PPM), with symbol exclusion on every prediction."""

    def __init__(self, texts, order, escape="D", verbatim=False):
        self.order = order
        self.escape = escape
        self.verbatim = verbatim
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text):
        data = (
            (text or "").encode()
            if self.verbatim
            else b"".join(word + b" " for word in tokens(text)[:-1])
        )
        symbols = (END_SYMBOL,) * self.order + (*data, END_SYMBOL)
        return [
            (symbols[i : i + self.order], symbols[i + self.order])
            for i in range(len(data) + 1)
        ]

    def probability(self, context, symbol):
        excluded, probability = set(), 1.0
        for start in range(self.order + 1):
            candidates = {
                sym: n
                for sym, n in self.followers[context[start:]].items()
                if sym not in excluded
            }
            total = sum(candidates.values())
            distinct = len(candidates)
            if symbol in candidates:
                count = candidates[symbol]
                return probability * (
                    count / (total + distinct)
                    if self.escape == "C"
                    else (count - 0.5) / total
                )
            if candidates:
                probability *= (
                    distinct / (total + distinct)
                    if self.escape == "C"
                    else distinct / (2 * total)
                )
            excluded |= candidates.keys()
        return probability / (256 - len(excluded))

    def score(self, text):
        """Sum the symbols' log10 probabilities, rounding each to 32 fractional bits as the operator specifies."""
        return (
            sum(
                round(math.log10(self.probability(*event)) * 2**32)
                for event in self.events(text)
            )
            / 2**32
        )


def random_texts(seed, count, words=60):
    rng = random.Random(seed)
    return [
        random_text(rng, rng.randint(1, words), rng.choice(["en", "en", "de"]))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return ppm.fit_partial_matching(
        documents(spark, enumerate(random_texts(1, 300))), order=3
    )


@pytest.mark.parametrize(
    "order, escape, verbatim", [(0, "D", False), (2, "C", True), (6, "D", True)]
)
def test_ppm_scores_match_reference(spark, order, escape, verbatim):
    train_texts = [*random_texts(2, 40), None, "aaaaaaaaaa"]
    texts = [
        *train_texts[:5],
        *random_texts(3, 15),
        *EDGE_CASE_TEXTS,
        random_text(random.Random(4), 20, "el"),
    ]
    fitted_model = ppm.fit_partial_matching(
        documents(spark, enumerate(train_texts)), order, escape, verbatim
    )
    reference = ReferencePPM(train_texts, order, escape, verbatim)
    assert_same_rows(
        score_texts(documents(spark, enumerate(texts)), {"m": fitted_model}).select(
            "doc_id", "m.keys", "m.log10_p"
        ),
        [
            (n, len(reference.events(text)), reference.score(text))
            for n, text in enumerate(texts)
        ],
    )


def test_incremental_update_of_saved_model_matches_full_fit(spark, tmp_path):
    initial_texts = random_texts(8, 30)
    new_texts = [*random_texts(9, 30), None, "Upper  Case\n"]
    ppm.fit_partial_matching(
        documents(spark, enumerate(initial_texts)), 2, "C", verbatim=True
    ).save(tmp_path)
    updated_model = ppm.update_ppm_model(
        ppm.load_ppm_model(spark, tmp_path), documents(spark, enumerate(new_texts))
    )
    reference = ReferencePPM(initial_texts + new_texts, 2, "C", verbatim=True)
    texts = [*random_texts(10, 10), *EDGE_CASE_TEXTS]
    assert_same_rows(
        score_texts(documents(spark, enumerate(texts)), {"m": updated_model}).select(
            "doc_id", "m.log10_p"
        ),
        [(n, reference.score(text)) for n, text in enumerate(texts)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        updated_model.save(tmp_path)


def test_symbol_probabilities_sum_to_one_per_context(spark, model):
    contexts = [
        0,
        *(
            sum((byte + 1) << 8 * lag for lag, byte in enumerate(s[::-1]))
            for s in (b"tio", b"qin", b"qqq")
        ),
    ]
    keys_df = spark.range(ppm.SYMBOLS).select(
        "id", explode(lit(contexts)).alias("context")
    )
    log_probs_df = model.price(
        keys_df.select((col("context").cast("long") * 256 + col("id")).alias("key"))
    )
    totals_df = log_probs_df.groupBy(shiftright("key", 8)).agg(
        F.sum(F.pow(10.0, "log10_p"))
    )
    assert_same_rows(totals_df, [(context, 1.0) for context in contexts])


def test_scores_are_independent_of_broadcast_size(spark, model):
    docs_df = documents(
        spark, enumerate([*random_texts(5, 30), *EDGE_CASE_TEXTS, "x" * 100])
    )
    models = {"row": model, "parts": fit_unigrams(docs_df.filter("doc_id % 2 = 1"))}
    results = [
        sorted(collect_rows(score_texts(docs_df, models, common_keys=limit)))
        for limit in (0, 150, 1 << 20)
    ]
    assert results[0] == results[1] == results[2]


def test_unseen_text_is_more_likely_than_shuffled_text(spark, model):
    rng = random.Random(6)
    texts = [random_text(rng, 40) for _ in range(20)] + [random_text(rng, 400_000)]
    shuffled_texts = ["".join(rng.sample(text, len(text))) for text in texts]
    scored_df = score_texts(
        documents(spark, enumerate(texts + shuffled_texts)), {"m": model}
    )
    nll_per_byte = [
        nll
        for _, nll in sorted(
            collect_rows(scored_df.select("doc_id", -col("m.log10_p") / col("m.keys")))
        )
    ]
    assert 2 * max(nll_per_byte[: len(texts)]) < min(nll_per_byte[len(texts) :])


@pytest.mark.parametrize("kind", [int, str])
@pytest.mark.parametrize("size", [0, 1, 1024])
def test_key_counts_and_lookups_match_python_dicts(kind, size, monkeypatch):
    monkeypatch.setattr(key_tables, "_MOST_TALLIED", 900)
    rng, counts = random.Random(size), Counter()
    keys = [kind(rng.randrange(2000) << 40) for _ in range(5000)]
    for partial_counts in key_tables.sum_counts_by_key(
        pa.array(keys[i : i + 700]) for i in range(0, 5000, 700)
    ):
        counts.update(dict(zip(*partial_counts.to_pydict().values())))
    assert counts == Counter(keys)

    top_counts = dict(counts.most_common(size))
    lookup = key_tables.build_lookup_table(
        pa.array(list(top_counts), pa.array(keys).type),
        np.array(list(top_counts.values()), float),
    )
    assert np.nan_to_num(lookup(pa.array(keys))).tolist() == [
        top_counts.get(key, 0) for key in keys
    ]


def make_edge_case_rows():
    texts = [*random_texts(7, 60), *EDGE_CASE_TEXTS * 4, "The THE the É é", "end"]
    return [
        *enumerate(texts),
        (3, "twice the same"),
        (3, "twice the same"),
        (None, "no id"),
    ]


def is_held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [row for row in make_edge_case_rows() if is_held_out(row[0])],
        [],
    ],
    ids=len,
)
def test_job_fits_on_training_split_and_scores_all_rows(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    train_texts = [text for doc_id, text in rows if is_held_out(doc_id) is False]
    counts = Counter(token for text in train_texts for token in tokens(text))
    reference = ReferencePPM(train_texts, ppm.ORDER)

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            unigram_score,
            reference.score(text),
        )

    scored_df = jobs.text_likelihoods(spark, str(tmp_path))
    assert_same_rows(
        scored_df.drop("bits_per_byte"), [build_expected_row(*row) for row in rows]
    )
