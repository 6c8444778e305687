"""Byte-level language model using prediction by partial matching (PPM; Cleary and Witten, 1984), trained on a corpus.

Each byte is predicted from the longest context in which it occurred during training. Every longer known context
adds an escape penalty, and its symbols are excluded from the shorter contexts. Below the empty context, the model
falls back to a uniform distribution over the remaining symbols. A text's code length is the sum over its bytes
and its end-of-text symbol.

The context trie is a table with one row per node; a node's parent is its context without the oldest byte. The trie
is not pruned, so it grows with the corpus. After training, a byte's log probability depends only on its n-gram:
the byte plus its longest context. Known n-grams are scored from the trie's leaves. Unseen n-grams are scored by
traversing the trie once per distinct n-gram, with one join per depth.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    map_from_entries,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    try_element_at,
    when,
)

from wattloom.llm.batches import strings_to_buffers
from wattloom.llm.likelihood import KeyExtractor, count_keys
from wattloom.llm.unigrams import lowered_tokens
from wattloom.session import materialize

# A symbol is a byte value plus one (UTF-8 never uses byte 255). Zero marks end of text and pads the initial context.
SYMBOLS, _BITS = 256, 8
ORDER, MAX_ORDER = 5, 63 // _BITS - 1
# Escape estimators by Moffat (C) and Howard (D), as (count discount, escape weight) per distinct symbol.
_ESCAPE_METHODS = {"C": (0.0, 1.0), "D": (0.5, 0.5)}
# Levels up to this depth have at most 256 nodes of 256 counts each, so they are small enough to broadcast.
_SHALLOW_DEPTH = 1


@dataclass(frozen=True)
class PartialMatchModel:
    """PPM model for use with ``likelihood.score_texts``.

    Each ``trie`` node has a ``depth``, a ``context``, ``followers`` (a map from next symbol to count), the number
    of ``distinct`` followers, their ``total`` count, and ``in_parent`` (the total count of those symbols in the
    parent node). A parent contains every follower of its children, so these fields are enough to apply exclusion.
    """

    known: DataFrame
    cut: KeyExtractor
    trie: DataFrame
    order: int
    escape: str
    verbatim: bool

    def save(self, path: str) -> None:
        """Save to a new directory for ``load_ppm_model``. Settings are written last and mark the save as complete."""
        self.trie.write.parquet(f"{path}/trie")
        self.known.write.parquet(f"{path}/known")
        settings = lit(self.order).alias("order"), lit(self.escape).alias("escape")
        single_row_df = self.trie.sparkSession.range(1, numPartitions=1)
        single_row_df.select(
            *settings, lit(self.verbatim).alias("verbatim")
        ).write.parquet(f"{path}/settings")

    def price(self, keys: DataFrame) -> DataFrame:
        discount, escape_weight = _ESCAPE_METHODS[self.escape]
        initial_state = {
            "log10_p": 0.0,
            "is_searching": True,
            "excluded": 0,
            "excluded_total": 0,
        }
        state_df = keys.withColumns(
            {name: lit(value) for name, value in initial_state.items()}
        )
        is_searching = col("is_searching")
        log10_p = col("log10_p")
        count = try_element_at("followers", _last(col("key"), 1))
        n_candidates = col("distinct") - col("excluded")
        denominator = (
            col("total")
            - col("excluded_total")
            + (escape_weight - discount) * n_candidates
        )
        step_log10_p = when(
            is_searching & (n_candidates > 0),
            log10(
                coalesce(count - discount, escape_weight * n_candidates) / denominator
            ),
        )

        for depth in range(self.order, -1, -1):
            nodes = self.trie.filter(col("depth") == depth)
            matches_context = col("context") == _last(shiftright("key", _BITS), depth)
            state_df = state_df.join(
                broadcast(nodes) if depth <= _SHALLOW_DEPTH else nodes,
                matches_context,
                "left",
            ).select(
                "key",
                (log10_p + step_log10_p.otherwise(0.0)).alias("log10_p"),
                (is_searching & count.isNull()).alias("is_searching"),
                coalesce("distinct", lit(0)).alias("excluded"),
                coalesce("in_parent", lit(0)).alias("excluded_total"),
            )
        fallback_log10_p = when(
            is_searching, -log10(SYMBOLS - col("excluded"))
        ).otherwise(0.0)
        return state_df.select("key", (log10_p + fallback_log10_p).alias("log10_p"))


def fit_partial_matching(
    documents: DataFrame, order: int = ORDER, escape: str = "D", verbatim: bool = False
) -> PartialMatchModel:
    """Fit a PPM model on the ``text`` column, using contexts of up to ``order`` bytes.

    Unless ``verbatim`` is set, each text is normalized to its words, with A-Z lowercased and one space after each.
    Formatting then has no effect on the score, and probabilities are comparable with those of ``unigrams``. Null
    text is treated as empty and contributes only an end-of-text symbol. Duplicate rows are each counted. Empty
    input yields a uniform distribution over all symbols.
    """
    if not 0 <= order <= MAX_ORDER or escape not in _ESCAPE_METHODS:
        raise ValueError(
            f"the order lies between 0 and {MAX_ORDER}, and the escape is one of {sorted(_ESCAPE_METHODS)}"
        )
    return _build_model_from_counts(
        count_keys(documents, _make_ngram_extractor(order, verbatim), "long"),
        order,
        escape,
        verbatim,
    )


def update_ppm_model(
    model: PartialMatchModel, documents: DataFrame
) -> PartialMatchModel:
    """Return ``model`` updated with ``documents``. Equivalent to a full refit, without rereading the original texts."""
    combined_counts = model.known.select("key", "count").union(
        count_keys(documents, model.cut, "long")
    )
    return _build_model_from_counts(
        combined_counts, model.order, model.escape, model.verbatim
    )


def load_ppm_model(spark: SparkSession, path: str) -> PartialMatchModel:
    """Load the model saved at ``path``. Its tables are read lazily from that path each time it scores."""
    settings, known, trie = (
        spark.read.parquet(f"{path}/{name}") for name in ("settings", "known", "trie")
    )
    order, escape, verbatim = settings.first()
    return PartialMatchModel(
        known, _make_ngram_extractor(order, verbatim), trie, order, escape, verbatim
    )


def grams(texts: pa.Array, order: int, verbatim: bool) -> pa.ListArray:
    """Return each text's n-grams: every symbol bit-packed with its ``order`` predecessors, newest in the low bits."""
    data, offsets = strings_to_buffers(
        texts if verbatim else pc.binary_join(lowered_tokens(texts), " ")
    )
    symbols = np.pad(np.insert(data + 1, offsets[1:], 0), (7, 0))
    offsets = offsets + np.arange(len(offsets))
    packed = np.ndarray(offsets[-1], ">i8", symbols, strides=1) & _symbol_mask(
        order + 1
    )
    for position in range(order):
        packed[offsets[:-1][np.diff(offsets) > position] + position] &= _symbol_mask(
            position + 1
        )
    return pa.ListArray.from_arrays(offsets, packed)


def _make_ngram_extractor(order: int, verbatim: bool) -> KeyExtractor:
    return partial(grams, order=order, verbatim=verbatim)


def _build_model_from_counts(
    counts: DataFrame, order: int, escape: str, verbatim: bool
) -> PartialMatchModel:
    trie = materialize(_build_trie(counts, order), "context-trie")
    known = materialize(_leaf_log_probs(trie, order, escape), "known-grams")
    return PartialMatchModel(
        known, _make_ngram_extractor(order, verbatim), trie, order, escape, verbatim
    )


def _build_trie(counts: DataFrame, order: int) -> DataFrame:
    """Build one trie node per context. A node has at most 256 followers and 256 children, so there are no hot keys."""
    suffixes = array(*(_last(col("key"), depth + 1) for depth in range(order + 1)))
    edges = counts.select(posexplode(suffixes).alias("depth", "gram"), "count")
    edges = edges.groupBy("depth", "gram").agg(F.sum("count").alias("count"))
    depth = col("depth")
    masks = array(
        *(lit(_symbol_mask(n_symbols)).cast("long") for n_symbols in range(order + 1))
    )
    parent_edges = edges.select(
        (depth + 1).alias("depth"),
        col("gram").alias("ending"),
        col("count").alias("above"),
    )
    joined_df = edges.withColumn("ending", col("gram").bitwiseAND(masks[depth])).join(
        parent_edges, ["depth", "ending"], "left"
    )
    return joined_df.groupBy("depth", shiftright("gram", _BITS).alias("context")).agg(
        map_from_entries(collect_list(struct(_last(col("gram"), 1), "count"))).alias(
            "followers"
        ),
        F.count("*").alias("distinct"),
        F.sum("count").alias("total"),
        F.sum("above").alias("in_parent"),
    )


def _leaf_log_probs(trie: DataFrame, order: int, escape: str) -> DataFrame:
    """Compute log probabilities of the training n-grams. They match their longest context, so no exclusion applies."""
    discount, escape_weight = _ESCAPE_METHODS[escape]
    followers = trie.filter(col("depth") == order).select(
        "*", explode("followers").alias("symbol", "count")
    )
    key = shiftleft("context", _BITS) + col("symbol")
    probability = (col("count") - discount) / (
        col("total") + (escape_weight - discount) * col("distinct")
    )
    return followers.select(
        key.alias("key"), "count", log10(probability).alias("log10_p")
    )


def _last(packed: Column, n_symbols: int) -> Column:
    return packed.bitwiseAND(lit(_symbol_mask(n_symbols)).cast("long"))


def _symbol_mask(n_symbols: int) -> int:
    return (1 << _BITS * n_symbols) - 1
