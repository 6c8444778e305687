"""Unigram language model, used as a baseline for more sophisticated models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from wattloom.llm.likelihood import count_keys
from wattloom.llm.words import split_words_with_end_marker


def lowered_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words, followed by an end marker."""
    return split_words_with_end_marker(pc.ascii_lower(texts))


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model for ``likelihood.score_texts``.

    ``tokens`` is the number of training tokens. All out-of-vocabulary words have the same log probability.
    """

    known: DataFrame
    tokens: int
    unknown_log10_p: float

    cut = staticmethod(lowered_tokens)

    def price(self, keys: DataFrame) -> DataFrame:
        return keys.select("key", lit(self.unknown_log10_p).alias("log10_p"))


def fit_unigrams(documents: DataFrame, smoothing: float = 0.1) -> UnigramModel:
    """Fit a unigram model on ``text``, including duplicate rows. Null or empty texts contribute only the end marker.

    Uses additive ``smoothing``, with one extra vocabulary entry for all out-of-vocabulary words. If the input
    is empty, every token is out of vocabulary and has probability 1.
    """
    counts = count_keys(documents, lowered_tokens, "string")
    n_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    smoothed_total = (n_tokens or 0) + smoothing * (vocab_size + 1)
    vocabulary = counts.withColumn(
        "log10_p", log10((col("count") + smoothing) / smoothed_total)
    )
    return UnigramModel(
        vocabulary, n_tokens or 0, math.log10(smoothing / smoothed_total)
    )
