"""Split Arrow batches of text into words on ASCII whitespace."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

# Equivalent definition of a word for Spark's regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words_with_end_marker(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end marker."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
