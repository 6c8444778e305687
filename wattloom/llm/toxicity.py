"""Toxicity classification with a string-kernel SVM that also detects words obfuscated by gaps or inserted characters.

The SVM scores every word, so a toxic word is detected regardless of document length. Labels apply to
sentences or whole documents, which makes this multiple-instance learning: words from clean texts are
negative examples, and the words that explain the toxic labels are positive examples. A text's score
depends on its maximum word margin and on its number of toxic words relative to its length.

Some toxic phrases are bigrams whose words are harmless on their own. Those words become *cues*. Each occurrence
of a cue is also scored concatenated with each adjacent token, so that the kernel's subsequences span both.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wattloom.llm.batches import (
    WordCache,
    limit_arrow_batch_size,
    splitmix64,
    lengths_to_offsets,
    sanitize_text,
    strings_to_buffers,
    buffers_to_strings,
    chunk_texts,
)
from wattloom.llm.string_kernel import KernelMachine, SubsequenceKernel
from wattloom.operators.skew import first_per_key
from wattloom.session import materialize

TOXICITY_THRESHOLD = 0.5
_RUN_BYTES = 8 << 20
# Under the prior, a text is toxic if any of its words has a positive margin.
_PRIOR_WEIGHTS = np.array([4.0, 0.0, 0.0, 0.0])
_PRIOR_STRENGTHS = np.array([2.0, 0.1, 2.0, 0.1])
_LENGTH_FEATURE_INDEX = 2
_CALIBRATION_STEPS = 100
_GAPPED_COST = 0.1
_STEM_LENGTHS = range(4, 9)
# Longer words (e.g. in scripts without spaces) are split into chunks of this length with 50% overlap, not truncated.
_WORD_CHUNK_LENGTH = 64
_SIGNATURES, _SHINGLE_TOKENS = 3, 5
# Expected fraction of a toxic word's occurrences that are in texts labelled toxic.
_MIN_PURITY = 0.99
_NOT_ALPHANUMERIC = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and the logistic regression ``weights`` applied to text-level features."""

    machine: KernelMachine
    weights: np.ndarray
    cues: frozenset[str] = frozenset()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 4000,
    max_clean: int = 16000,
    landmarks: int = 768,
    hard_negatives: int = 1000,
    rounds: int = 3,
    cost: float = 30.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on the ``text`` of ``documents`` (sentences or longer), using the 0/1 ``toxic`` column of ``labels``.

    Up to ``max_toxic`` toxic and ``max_clean`` clean ids are sampled by hash, and their words are counted
    on the cluster. The SVM is trained on at most ``landmarks // 2`` toxic words and on clean words. Each of
    the ``rounds`` of hard negative mining adds the ``hard_negatives`` clean words that the previous fit
    scored highest. ``cost`` is the penalty for margin violations.

    Null labels are ignored, an id with conflicting labels is toxic, and duplicates and near-duplicates count
    once. If no word is significantly toxic (e.g. when either class is empty), the model flags nothing.
    """
    examples = _sample_training_examples(documents, labels, max_toxic, max_clean)
    vocabulary = _build_vocabulary(examples, frozenset())
    llr, llr_threshold = _log_likelihood_ratio(vocabulary)
    toxic_words = _select_toxic_words(vocabulary, llr, llr_threshold, landmarks // 2)
    if bigrams := _find_toxic_bigrams(
        examples, toxic_words, llr > llr_threshold, landmarks // 2
    ):
        vocabulary = _build_vocabulary(examples, _words_in_bigrams(bigrams))
        toxic_words = _select_toxic_words(
            vocabulary, llr, llr_threshold, landmarks // 2
        )
    cues = _words_in_bigrams(
        [bigram for bigram in bigrams if bigram.replace(" ", "") in toxic_words]
    )
    if not toxic_words:
        return ToxicityModel(
            KernelMachine(kernel, [], np.empty(0), -1.0), _PRIOR_WEIGHTS
        )

    clean_vocab = vocabulary.filter(
        (col("clean") > 0) & ~col("word").isin(list(toxic_words))
    ).select("word", "clean")
    negatives = dict(clean_vocab.orderBy(xxhash64("word"), "word").take(hard_negatives))
    svm = _fit_kernel_machine(kernel, toxic_words, negatives, landmarks, cost)
    for _ in range(rounds):
        negatives |= dict(
            clean_vocab.orderBy(_margin_column(svm, col("word")).desc(), "word").take(
                hard_negatives
            )
        )
        svm = _fit_kernel_machine(
            kernel, toxic_words, _rank_hard_negatives(svm, negatives), landmarks, cost
        )

    feature_rows = sorted(
        examples.select(
            "example", "toxic", _features_column(examples.sparkSession, svm, cues)
        ).collect()
    )
    _, is_toxic, features = map(np.array, zip(*feature_rows))
    return ToxicityModel(svm, _fit_calibration(features, is_toxic), cues)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full ``text``. Scores of ``TOXICITY_THRESHOLD`` or more are toxic.

    Null texts and texts without words score 0. An existing ``toxicity`` column is replaced; other columns are kept.
    Rows are scored independently with no shuffle, so duplicates are kept and empty input gives empty output.
    """
    weights = model.weights
    worker_cache = documents.sparkSession.sparkContext.broadcast({})

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        features = _extract_features(
            texts, model.machine, model.cues, worker_cache.value
        )
        return pa.array(
            np.where(
                features[:, _LENGTH_FEATURE_INDEX] > 0,
                _sigmoid(features @ weights),
                0.0,
            )
        )

    return limit_arrow_batch_size(documents).withColumn(
        "toxicity", toxicity_udf(sanitize_text("text"))
    )


def _extract_features(
    texts: pa.Array, svm: KernelMachine, cues: frozenset[str], worker_cache: dict
) -> np.ndarray:
    """Return each text's features: maximum margin, log toxic word count, log word count, and an intercept term.

    ``worker_cache`` persists for the lifetime of the worker and caches the margins of previously seen tokens.
    """
    if "memo" not in worker_cache:
        worker_cache["memo"] = _make_token_margin_cache(svm)
    max_margins = np.full(len(texts), -1.0, np.float32)
    n_toxic = np.zeros(len(texts))
    n_words = np.zeros(len(texts))
    for chunk in chunk_texts(texts, _RUN_BYTES):
        tokens, rows = _tokenize(texts[chunk], cues)
        margins = worker_cache["memo"](tokens).to_numpy()
        n_texts = chunk.stop - chunk.start
        np.maximum.at(max_margins[chunk], rows, margins)
        n_toxic[chunk] = np.bincount(rows, np.clip(margins + 0.5, 0, 1), n_texts)
        n_words[chunk] = np.bincount(rows, np.isfinite(margins), n_texts)
    return np.column_stack(
        [
            np.minimum(max_margins, 1),
            np.log1p(n_toxic),
            np.log1p(n_words),
            np.ones(len(texts)),
        ]
    )


def _features_column(
    spark: SparkSession, svm: KernelMachine, cues: frozenset[str]
) -> Column:
    worker_cache = spark.sparkContext.broadcast({})

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            _extract_features(texts, svm, cues, worker_cache.value).tolist(),
            pa.list_(pa.float64()),
        )

    return features_udf("text")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression regularized toward the prior, so text length matters only if the labels support it."""
    weights = _PRIOR_WEIGHTS.copy()
    prior_precision = np.diag(_PRIOR_STRENGTHS)
    for _ in range(_CALIBRATION_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + prior_precision @ (
            weights - _PRIOR_WEIGHTS
        )
        step = np.linalg.solve(
            (features.T * (probs * (1 - probs))) @ features + prior_precision, gradient
        )
        weights -= step / max(1, np.abs(features @ step).max() / 2)
    return weights


def _fit_kernel_machine(
    kernel: SubsequenceKernel,
    positives: dict[str, int],
    negatives: dict[str, int],
    n_landmarks: int,
    cost: float,
) -> KernelMachine:
    """Fit the SVM, weighting words by document frequency and augmenting positives with a gap at each position."""
    gapped = [
        f"{word[:pos]}_{word[pos:]}"
        for word in positives
        for pos in range(1, len(word))
    ]
    labels = np.repeat([1.0, -1.0], [len(gapped) + len(positives), len(negatives)])
    sample_weights = np.concatenate(
        [
            np.full(len(gapped), _GAPPED_COST),
            np.sqrt([*positives.values(), *negatives.values()]),
        ]
    )
    words = [*positives, *negatives]
    return KernelMachine.fit(
        kernel, words[:n_landmarks], [*gapped, *words], labels, cost * sample_weights
    )


def _tokenize(
    texts: pa.Array, cues: frozenset[str] = frozenset()
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on whitespace and return the tokens and the row index of each.

    Three or more consecutive single characters are merged into one token. Bigrams containing one of the
    ``cues`` are appended at the end, each concatenated into one token.
    """
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten()
    rows = pc.list_parent_indices(token_lists).to_numpy()
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    extends_run = np.concatenate(
        [
            [False],
            is_single_char[1:] & is_single_char[:-1] & (rows[1:] == rows[:-1]),
            [False],
        ]
    )
    is_start = np.concatenate(
        [[True], ~(extends_run[1:-1] & (extends_run[:-2] | extends_run[2:])), [True]]
    )[: len(tokens) + 1]
    data, offsets = strings_to_buffers(tokens)
    tokens = buffers_to_strings(data, offsets[is_start], pa.large_string())
    rows = rows[is_start[:-1]]
    if not cues:
        return tokens, rows
    encoded = tokens.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), _NOT_ALPHANUMERIC, ""
    )
    is_cue = (
        pc.is_in(normalized, pa.array(cues, tokens.type))
        .take(encoded.indices)
        .to_numpy(zero_copy_only=False)
    )
    bigram_starts = np.flatnonzero((is_cue[:-1] | is_cue[1:]) & (rows[:-1] == rows[1:]))
    bigrams = pc.binary_join_element_wise(
        tokens.take(bigram_starts),
        tokens.take(bigram_starts + 1),
        pa.scalar("", tokens.type),
    )
    return pa.concat_arrays([tokens, bigrams]), np.concatenate(
        [rows, rows[bigram_starts]]
    )


def _words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalize ``tokens`` to lowercase words and return the words and the source token index of each.

    A token with internal punctuation yields both its joined form and its individual parts.
    """
    normalized = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(tokens), _NOT_ALPHANUMERIC, " ")
    )
    multipart_idx = np.flatnonzero(
        pc.match_substring(normalized, " ").to_numpy(zero_copy_only=False)
    )
    parts = pc.split_pattern(normalized.take(multipart_idx), " ")
    words = pa.concat_arrays(
        [pc.replace_substring(normalized, " ", ""), parts.flatten()]
    )
    token_idx = np.concatenate(
        [
            np.arange(len(tokens)),
            multipart_idx[pc.list_parent_indices(parts).to_numpy()],
        ]
    )
    lengths = pc.utf8_length(words).to_numpy()
    is_short = (lengths > 0) & (lengths <= _WORD_CHUNK_LENGTH)
    is_long = lengths > _WORD_CHUNK_LENGTH
    chunks = pa.array(
        map(_split_long_word, words.filter(is_long).to_pylist()), pa.list_(words.type)
    )
    token_idx = np.concatenate(
        [
            token_idx[is_short],
            np.repeat(token_idx[is_long], chunks.value_lengths().to_numpy()),
        ]
    )
    return pa.concat_arrays([words.filter(is_short), chunks.flatten()]), token_idx


def _split_long_word(word: str) -> list[str]:
    return [
        word[start : start + _WORD_CHUNK_LENGTH]
        for start in range(
            0, len(word) - _WORD_CHUNK_LENGTH // 2, _WORD_CHUNK_LENGTH // 2
        )
    ]


def _words_in_bigrams(bigrams: Collection[str]) -> frozenset[str]:
    return frozenset(" ".join(bigrams).split())


def _make_token_margin_cache(svm: KernelMachine) -> WordCache:
    scorer = svm.scorer()

    def compute_max_margins(tokens: pa.Array) -> pa.Array:
        words, token_idx = _words(tokens)
        encoded = words.dictionary_encode()
        max_margins = np.full(len(tokens), -np.inf, np.float32)
        np.maximum.at(
            max_margins,
            token_idx,
            scorer.margins(encoded.dictionary)[encoded.indices.to_numpy()],
        )
        return pa.array(max_margins)

    return WordCache(compute_max_margins)


def _margin_column(svm: KernelMachine, word: Column) -> Column:
    @arrow_udf("float")
    def margin_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = svm.scorer()
        for words in batches:
            yield pa.array(scorer.margins(words))

    return margin_udf(word)


def _rank_hard_negatives(svm: KernelMachine, words: dict[str, int]) -> dict[str, int]:
    entries = list(words.items())
    margins = svm.scorer().margins(pa.array(words.keys(), pa.string()))
    return dict(entries[i] for i in np.argsort(-margins, kind="stable"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int
) -> DataFrame:
    """Sample labelled documents as ``example``, ``toxic`` and ``text`` rows, removing near-duplicates."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for label, limit in ((True, max_toxic), (False, max_clean))
    )
    texts = limit_arrow_batch_size(documents).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    texts = texts.join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
    texts = first_per_key(texts, ["doc_id"], [xxhash64("text")])
    signatures = arrow_udf(_minhash_signatures, "array<long>")("text").alias(
        "signatures"
    )
    texts = texts.select(
        xxhash64("doc_id").alias("example"), "toxic", "text", signatures
    )
    texts = materialize(texts, "toxicity-examples")

    exploded = texts.select(
        "example", "toxic", posexplode("signatures").alias("number", "signature")
    )
    first_per_bucket = exploded.groupBy("toxic", "number", "signature").agg(
        F.min("example").alias("example")
    )
    deduplicated_ids = (
        first_per_bucket.groupBy("example").count().filter(col("count") == _SIGNATURES)
    )
    return texts.join(broadcast(deduplicated_ids), "example", "left_semi").drop(
        "signatures"
    )


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute MinHash values over each text's five-token shingles. Near-duplicates likely share at least one."""
    tokens, rows = _tokenize(texts)
    tokens = tokens.dictionary_encode()
    same_row = np.diff(rows, prepend=-1) == 0
    hashes = np.fromiter(
        map(xxh64_intdigest, tokens.dictionary.to_pylist()), np.uint64
    )[tokens.indices.to_numpy()]
    shingles = hashes
    signatures = np.zeros((_SIGNATURES, len(texts)), np.uint64)
    for _ in range(_SHINGLE_TOKENS - 1):
        shingles = hashes ^ np.roll(splitmix64(shingles), 1) * same_row
    for seed, signature in enumerate(signatures):
        np.maximum.at(signature, rows, splitmix64(shingles + np.uint64(seed)))
    return pa.array(signatures.T.view(np.int64).tolist(), pa.list_(pa.int64()))


def _build_vocabulary(examples: DataFrame, cues: frozenset[str]) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""
    count_words = partial(_count_words, cues=cues)
    counts = examples.select("toxic", "text").mapInArrow(
        count_words, "word string, toxic long, clean long"
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    return materialize(counts.groupBy("word").agg(*sums), "toxicity-words")


def _count_words(
    batches: Iterator[pa.RecordBatch], cues: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, rows = _tokenize(batch["text"], cues)
        tokens = tokens.dictionary_encode()
        words, token_idx = _words(tokens.dictionary)
        words, order = words.dictionary_encode(), np.argsort(token_idx, kind="stable")
        token_offsets = lengths_to_offsets(
            np.bincount(token_idx, minlength=len(tokens.dictionary))
        )
        token_words = pa.ListArray.from_arrays(
            token_offsets, words.indices.take(order)
        ).take(tokens.indices)
        word_row_keys = (
            token_words.flatten().to_numpy().astype(np.int64) * len(batch)
            + rows[pc.list_parent_indices(token_words).to_numpy()]
        )
        word_idx, row_idx = np.divmod(pc.unique(word_row_keys).to_numpy(), len(batch))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_idx]
        toxic, clean = (
            np.bincount(word_idx[mask], minlength=len(words.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"word": words.dictionary.cast(pa.string()), "toxic": toxic, "clean": clean}
        )


def _log_likelihood_ratio(vocabulary: DataFrame) -> tuple[Column, float]:
    """Return the log-likelihood ratio that a word is toxic given its class counts, and its significance threshold."""
    toxic, clean = col("toxic"), col("clean")
    n_toxic, n_clean, n_tested = vocabulary.agg(
        F.sum(toxic), F.sum(clean), count_if(toxic > 0)
    ).first()
    if not (n_toxic and n_clean):
        return lit(0.0), 0.0
    base_rate = n_toxic / (n_toxic + n_clean)
    return (
        toxic * math.log(_MIN_PURITY / base_rate)
        + clean * math.log((1 - _MIN_PURITY) / (1 - base_rate)),
        math.log(n_tested) + 2,
    )


def _find_toxic_bigrams(
    examples: DataFrame,
    toxic_words: Collection[str],
    is_significant: Column,
    limit: int,
) -> list[str]:
    """Return the most frequent bigrams in toxic examples that contain none of the ``toxic_words``.

    Only bigrams that would be significant if they never occurred in clean examples are kept.
    """
    normalized = regexp_replace(
        regexp_replace(lower("text"), r"[^\pL\pM\pN\s]+", ""), r"\s+", " "
    )
    has_toxic_word = arrays_overlap(
        split("plain", " "), array_remove(split(lit(" ".join(toxic_words)), " "), "")
    )
    bigrams = array_distinct(
        regexp_extract_all("plain", lit(r"(?<!\S)(?=(\S+ \S+))"), 1)
    )
    unmatched = (
        examples.filter("toxic")
        .select(normalized.alias("plain"))
        .filter(~has_toxic_word)
    )
    counts = (
        unmatched.select(explode(bigrams).alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("toxic"))
    )
    candidates = counts.withColumn("clean", lit(0)).filter(is_significant)
    return [row.pair for row in candidates.orderBy(desc("toxic"), "pair").take(limit)]


def _select_toxic_words(
    vocabulary: DataFrame, llr: Column, llr_threshold: float, limit: int
) -> dict[str, int]:
    """Return the most frequent words with a positive ``llr`` whose full form or stem exceeds ``llr_threshold``."""
    toxic = col("toxic")
    clean = col("clean")
    word = col("word")
    prefixes = (
        when(F.length(word) >= length, left(word, lit(length)))
        for length in _STEM_LENGTHS
    )
    stems = array(concat(word, lit(" ")), *prefixes)
    stemmed = vocabulary.withColumn("stem", explode(array_compact(stems)))
    toxic_stems = stemmed.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    toxic_stems = toxic_stems.filter(llr > llr_threshold).select("stem")
    toxic_words = (
        stemmed.filter(llr > 0)
        .join(toxic_stems, "stem", "left_semi")
        .select("word", "toxic")
        .distinct()
    )
    return dict(toxic_words.orderBy(toxic.desc(), word).take(limit))
