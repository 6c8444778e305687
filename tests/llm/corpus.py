"""Small synthetic test corpora and reference implementations of shared steps."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import table
from wattloom.llm.tokens import tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
SYLLABLES = {
    "en": "th er on an in ing tion ly ed wh".split(),
    "de": "sch ein ung keit ü ä ach lich pf tz".split(),
    "el": "κα το μη ρος λι θε πα νου".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "one",
    "Two WORDS",
    "a\x00b",
    "İß ǅ 👩\u200d👩\u200d👧 e\u0301 字字",
    "x\u00a0y \u2003 z\x1c\x85 w",
    "it's <|endoftext|> <|startoftext|>,  \n\n 'd",
    "z" * 3000,
]
# Column names that operators also use internally.
CONFLICTING_COLUMNS = "size shard slot fingerprint component_id node row score toxicity lang_pred weight block ids label".split()


def random_word(rng: random.Random, lang: str = "en") -> str:
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


def random_text(rng: random.Random, words: int, lang: str = "en") -> str:
    separators = [" ", ", ", ". ", ".\n"]
    weights = [16, 1, 2, 1]
    return "".join(
        random_word(rng, lang) + rng.choices(separators, weights)[0]
        for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return table(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_token_ids(text: str | None, name: str, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
