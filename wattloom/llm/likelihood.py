"""Text scoring with count-based language models that are too large for a single machine.

A model splits a text into *keys*, one per prediction, and the text's log probability is the sum over its keys.
The model remains a distributed table. Log probabilities of the most frequent keys are broadcast, so most of a text
is scored map-side and only its rare keys are joined with the model. The frequency cutoff never affects a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    rint,
    struct,
)

from wattloom.functions.columns import named_struct
from wattloom.llm.batches import limit_arrow_batch_size, sanitize_text, chunk_texts
from wattloom.llm.key_tables import build_lookup_table, sum_counts_by_key
from wattloom.operators.skew import find_hot_keys, key_sizes, salted_join
from wattloom.session import run_concurrently, materialize

# Maps each text to its list of keys, which must not be empty.
KeyExtractor = Callable[[pa.Array], pa.ListArray]

_RUN_BYTES = 1 << 20
_MAX_COMMON_KEY_LENGTH = 32
# Log probabilities are rounded to multiples of this, so that sums are exact and independent of order.
_RESOLUTION = 2.0**-32


class CountModel(Protocol):
    """A count-based language model.

    ``known`` holds every ``key`` that ``cut`` extracted from the training texts, with its ``count`` and ``log10_p``.
    """

    known: DataFrame
    cut: KeyExtractor

    def price(self, keys: DataFrame) -> DataFrame:
        """Compute ``log10_p`` for each distinct ``key`` not seen in training."""


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Materialize the ``count`` of every ``key`` to shared storage, aggregating map-side before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_arrays = (batch["text"] for batch in batches)
        return sum_counts_by_key(
            extract_keys(texts[chunk]).values
            for texts in text_arrays
            for chunk in chunk_texts(texts, _RUN_BYTES)
        )

    texts_df = limit_arrow_batch_size(documents).select(
        sanitize_text("text").alias("text")
    )
    partial_counts = texts_df.mapInArrow(count_partition, f"key {key_type}, count long")
    return materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "key-counts"
    )


def score_texts(
    documents: DataFrame,
    models: Mapping[str, CountModel],
    keep_cols: Sequence[str] = ("doc_id",),
    common_keys: int = 1 << 20,
) -> DataFrame:
    """Score each row's full ``text``, returning ``keep_cols`` and one struct column named after each model:

    - ``log10_p``: the log probability of the text, accurate to 2^-33 per key.
    - ``keys``: the number of predictions, including the end-of-text marker.
    - ``known``: how many of those keys were seen in training.

    A null text is treated as empty, so only its end marker is scored. Rows need no id: duplicates each get their own
    result, and identical texts get identical scores. Empty input gives an empty result. At most
    ``common_keys`` keys of up to 32 bytes are broadcast per model.
    """
    spark = documents.sparkSession
    model_names = list(models)
    broadcasts = {
        name: _broadcast_frequent_log_probs(model, common_keys)
        for name, model in models.items()
    }
    partial_scores = [
        _score_frequent_keys(model, broadcasts[name]).alias(name)
        for name, model in models.items()
    ]
    passthrough = struct(lit(0).alias("_any"), *keep_cols)
    row_id = monotonically_increasing_id()
    partial_df = limit_arrow_batch_size(documents).select(
        passthrough.alias("kept"), struct(*partial_scores).alias("parts")
    )
    partial_df = materialize(partial_df.withColumn("row", row_id), "common-scores")
    for broadcast in broadcasts.values():
        broadcast.destroy()

    def score_rare_keys(index: int) -> DataFrame:
        rare_df = partial_df.select(
            "row", explode(col("parts")[model_names[index]]["rare"]).alias("key")
        )
        key_counts = materialize(key_sizes(rare_df, ["key"]), "rare-keys")
        joined_df = salted_join(
            rare_df,
            _get_log_probs(models[model_names[index]], key_counts),
            ["key"],
            ["row"],
            crowded=find_hot_keys(key_counts),
        )
        aggregates = F.sum("log10_p").alias(f"rare_{index}"), count_if(
            ~col("is_known")
        ).alias(f"unknown_{index}")
        return joined_df.groupBy("row").agg(*aggregates)

    def combine_scores(index: int) -> Column:
        partial_score = col("parts")[model_names[index]]
        log10_p = partial_score["log10_p"] + coalesce(f"rare_{index}", lit(0.0))
        n_known = partial_score["keys"] - coalesce(f"unknown_{index}", lit(0))
        return named_struct(
            log10_p=log10_p, keys=partial_score["keys"], known=n_known
        ).alias(model_names[index])

    scored_df = partial_df
    for rare_scores_df in run_concurrently(
        spark, score_rare_keys, range(len(model_names))
    ):
        scored_df = scored_df.join(rare_scores_df, "row", "left")
    return scored_df.select(
        *(col("kept")[name].alias(name) for name in keep_cols),
        *map(combine_scores, range(len(model_names))),
    )


def _get_log_probs(model: CountModel, keys_df: DataFrame) -> DataFrame:
    """Return log probabilities for all known keys and those in ``keys_df``. Only unknown keys are computed."""
    unknown_df = materialize(
        model.price(keys_df.select("key").join(model.known, "key", "left_anti")),
        "unknown-keys",
    )
    known_df = model.known.select("key", "log10_p", lit(True).alias("is_known"))
    return _round_log_probs(
        known_df.unionByName(unknown_df.withColumn("is_known", lit(False)))
    )


def _round_log_probs(df: DataFrame) -> DataFrame:
    return df.withColumn("log10_p", rint(col("log10_p") / _RESOLUTION) * _RESOLUTION)


def _most_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short keys. A histogram of under 512 buckets sets the cutoff."""
    short_keys = counts.filter(
        octet_length(col("key").cast("string")) <= _MAX_COMMON_KEY_LENGTH
    )
    bucket = floor(8 * log2("count"))
    for bucket_id, n_keys in sorted(
        short_keys.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= n_keys
        if limit < 0:
            return short_keys.filter(bucket > bucket_id)
    return short_keys


def _broadcast_frequent_log_probs(model: CountModel, limit: int) -> Broadcast:
    frequent_keys = (
        _round_log_probs(_most_frequent_keys(model.known, limit))
        .drop("count")
        .toArrow()
    )
    lookup = build_lookup_table(
        frequent_keys["key"].combine_chunks(), frequent_keys["log10_p"].to_numpy()
    )
    return model.known.sparkSession.sparkContext.broadcast(lookup)


def _score_frequent_keys(model: CountModel, broadcast_lookup: Broadcast) -> Column:
    """Return a struct of a text's number of ``keys``, the ``log10_p`` of its frequent keys, and its ``rare`` keys."""
    extract_keys = model.cut

    @arrow_udf(
        f"keys long, log10_p double, rare array<{model.known.schema['key'].dataType.simpleString()}>"
    )
    def score(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _sum_frequent_log_probs(
                    extract_keys(texts[chunk]), broadcast_lookup.value
                )
                for chunk in chunk_texts(texts, _RUN_BYTES)
            ]
        )

    return score(sanitize_text("text"))


def _sum_frequent_log_probs(
    keys: pa.ListArray, lookup: Callable[[pa.Array], np.ndarray]
) -> pa.StructArray:
    offsets = keys.offsets.to_numpy().astype(np.int64)
    log_probs = lookup(keys.values)
    rare_indices = np.flatnonzero(np.isnan(log_probs))
    log_probs[rare_indices] = 0
    rare_keys = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, offsets), keys.values.take(rare_indices)
    )
    sums = np.add.reduceat(log_probs, offsets[:-1])
    return pa.StructArray.from_arrays(
        [np.diff(offsets), sums, rare_keys], ["keys", "log10_p", "rare"]
    )
