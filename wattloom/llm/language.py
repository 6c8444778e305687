"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from wattloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    sanitize_text,
    strings_to_buffers,
    chunk_texts,
)

UNDETERMINED = "und"
_RUN_BYTES = 1 << 20
_CHARACTERS_AT_ONCE = 1 << 16
_LANGUAGES_HELD = 16
_SPACE = ord(" ")
# An odd multiplier near 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramFeaturizer:
    """Extracts character n-grams of length 1 to ``longest`` and hashes them to ``bits`` bits.

    Texts are lowercased, and each run of characters that are neither letters nor marks becomes one space.
    """

    longest: int = 4
    bits: int = 18

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-feature matrix in blocks of (row indices, row offsets, column indices).

        There is one column index per n-gram occurrence, and a long text spans several blocks. N-grams that
        extend past the end of a text map to the sentinel column ``2 ** bits``.
        """
        for chunk in chunk_texts(texts, _RUN_BYTES):
            code_points, offsets = _to_normalized_code_points(texts[chunk])
            for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
                end = min(start + _CHARACTERS_AT_ONCE, len(code_points))
                block_offsets = np.clip(offsets, start, end) - start
                rows = np.flatnonzero(np.diff(block_offsets))
                window = np.pad(
                    code_points[start : end + self.longest - 1], (0, self.longest)
                )
                hashes = np.zeros(end - start, np.uint32)
                in_bounds = np.ones(end - start, bool)
                columns = np.empty((end - start, self.longest), np.intp)
                for shift in range(self.longest):
                    next_chars = window[shift : shift + end - start]
                    hashes = (hashes ^ (hashes >> 15) ^ next_chars) * _MULTIPLIER
                    in_bounds &= next_chars != 0
                    columns[:, shift] = np.where(
                        in_bounds, hashes >> (32 - self.bits), 1 << self.bits
                    )
                yield chunk.start + rows, block_offsets[
                    rows
                ] * self.longest, columns.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a feature-by-language matrix of log probabilities and a log prior per language."""

    features: NGramFeaturizer
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, or ``und`` and 0 if it has no letters."""
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts), pa.string()), np.zeros(
                len(texts)
            )
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for rows, offsets, columns in self.features.of(texts):
            log_likelihoods[rows] += np.add.reduceat(
                self.log_probabilities.take(columns, axis=0), offsets, dtype=np.float64
            )
        # Every character is counted once per n-gram length, so scale down to avoid overconfident scores.
        logits = log_likelihoods / self.features.longest + self.log_priors
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, logits.argmax(axis=1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(label_indices), np.where(
            has_letter, confidence, 0.0
        )


def fit_languages(
    examples: DataFrame,
    featurizer: NGramFeaturizer = NGramFeaturizer(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a naive Bayes model on the n-gram counts of every ``text`` whose ``lang`` is not null.

    Null texts are treated as empty, and rows are not deduplicated. A model fitted on no examples always predicts
    ``und``. Raises ``ValueError`` if there are more than ``max_languages`` labels. Together with
    ``featurizer.bits``, this limit bounds the size of the model, which is the only data collected and broadcast.
    """
    labelled_df = limit_arrow_batch_size(examples).filter(col("lang").isNotNull())
    labelled_df = labelled_df.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    label_counts = sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    if len(label_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    languages = tuple(row["lang"] for row in label_counts)
    n_features = 1 << featurizer.bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(n_features + 1, np.int64))
        for batch in batches:
            labels = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for language in np.unique(labels).tolist():
                if language not in counts and len(counts) == _LANGUAGES_HELD:
                    yield _nonzero_counts_to_batch(*counts.popitem())
                for _, _, columns in featurizer.of(
                    batch["text"].filter(labels == language)
                ):
                    np.add.at(counts[language], columns, 1)
        yield from (_nonzero_counts_to_batch(*entry) for entry in counts.items())

    partial_counts = labelled_df.mapInArrow(
        count_partition, "language int, feature int, count long"
    )
    totals = partial_counts.groupBy("language", "feature").agg(F.sum("count")).toArrow()
    language, feature, total = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((n_features + 1, len(languages)))
    counts[feature, language] = total

    # Ignore features unseen in training; smoothing them would favour the language with the least text.
    is_seen = counts.any(axis=1)
    smoothed = counts[is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[is_seen] = np.log(smoothed / smoothed.sum(axis=0))
    doc_counts = np.array([row["count"] for row in label_counts], float)
    return LanguageModel(
        featurizer, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full ``text``, and ``lang_score``, its probability.

    A text that is null or has no letters gets ``und`` with score 0. Ties are broken by language name.
    Existing columns with these two names are overwritten, and all others are preserved.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_priors, model.log_probabilities)
    )
    featurizer = model.features

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            LanguageModel(featurizer, *broadcast_params.value).predict(texts),
            ["language", "score"],
        )

    predictions_df = limit_arrow_batch_size(documents).withColumn(
        "lang_pred", predict(sanitize_text("text"))
    )
    return predictions_df.withColumns(
        {"lang_score": col("lang_pred.score"), "lang_pred": col("lang_pred.language")}
    )


def _to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and per-text offsets, with each text space-padded and zero-terminated."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), "  ", ""
    )
    code_points = np.frombuffer(
        strings_to_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    is_letter = pc.match_substring_regex(
        pa.array(map(chr, alphabet), pa.string()), r"[\pL\pM]"
    )
    translation_table = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    translation_table[alphabet] = np.where(
        is_letter.to_numpy(zero_copy_only=False), alphabet, _SPACE
    )
    code_points = translation_table[code_points]
    code_points[lengths_to_offsets(pc.utf8_length(padded).to_numpy())[1:] - 1] = 0
    code_points = code_points[
        np.concatenate(
            [[True], (code_points[1:] != _SPACE) | (code_points[:-1] != _SPACE)]
        )
    ]
    return code_points, np.concatenate([[0], np.flatnonzero(code_points == 0) + 1])


def _nonzero_counts_to_batch(language: int, counts: np.ndarray) -> pa.RecordBatch:
    features = np.flatnonzero(counts[:-1]).astype(np.int32)
    return pa.record_batch(
        {
            "language": np.full(len(features), language, np.int32),
            "feature": features,
            "count": counts[features],
        }
    )
