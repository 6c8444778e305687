"""Fill-in-the-middle (FIM) examples: move a text's middle to the end so that a left-to-right model learns to infill.

Follows Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Two split points
are sampled from a text's unit boundaries, and a skip list over the unit lengths maps them to code-point offsets.
The Python UDF returns only offsets, not text. There is no shuffle, and both batch and streaming input are supported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from wattloom.functions.columns import to_column
from wattloom.llm.batches import (
    limit_arrow_batch_size,
    sanitize_text,
    strings_to_buffers,
    buffers_to_strings,
    chunk_texts,
)
from wattloom.llm.skip_list import SkipList

PLAIN, PSM, SPM = "plain", "psm", "spm"
_RUN_BYTES = 1 << 20


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


# Whether a new unit starts between two bytes. Lines include their line feed, and words their trailing whitespace.
_UNIT_BOUNDARY_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "line": lambda before, after: before == ord("\n"),
    "word": lambda before, after: _is_space(before) & ~_is_space(after),
    "character": lambda before, after: (after & 0xC0) != 0x80,
}


@dataclass(frozen=True)
class FimSentinels:
    """Sentinel markers that precede each segment. They must not overlap, or parsing an example would be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        is_nested = any(left in right for left, right in permutations(markers, 2))
        pairs = product(markers, repeat=2)
        if is_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                f"markers must not contain or overlap each other or themselves, unlike {markers}"
            )


def fill_in_middle(
    documents: DataFrame,
    seed: int = 0,
    percent: int = 50,
    spm_percent: int = 50,
    unit: str = "line",
    markers: FimSentinels = FimSentinels(),
) -> DataFrame:
    """Apply the FIM transform to ``percent`` of the ``text`` values, splitting at line, word or character boundaries.

    Adds the following columns, replacing any with the same name:

    - ``output``: the example. If ``form`` is 'psm', it holds the prefix, suffix and middle, each after its marker.
      'spm', used for ``spm_percent`` of transformed rows, puts the suffix first. 'plain' is the unchanged text.
    - ``units``: the number of units in the text.
    - ``prefix_chars``, ``middle_chars``: lengths in code points, null for plain rows. Any segment may be empty.

    Sampling is derived from the SHA-256 of ``seed`` and ``doc_id``, so reruns and duplicate rows give the same
    result. Null ids and null texts are treated as empty strings. Empty texts and texts that contain a marker stay
    plain. Texts are never truncated or chunked before splitting, and empty input yields empty output.
    """
    if unit not in _UNIT_BOUNDARY_RULES:
        raise ValueError(
            f"a unit is one of {sorted(_UNIT_BOUNDARY_RULES)}, not {unit!r}"
        )
    text = sanitize_text("text")
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    draws = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]

    @arrow_udf("units long, prefix_end long, middle_end long")
    def split_points_udf(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        split_draws = np.stack([first_draw.to_numpy(), second_draw.to_numpy()])
        chunk_results = [
            _compute_split_points(texts[chunk], split_draws[:, chunk], unit)
            for chunk in chunk_texts(texts, _RUN_BYTES)
        ]
        return pa.StructArray.from_arrays(
            np.concatenate(chunk_results, axis=1), ["units", "prefix_end", "middle_end"]
        )

    is_plain = (octet_length(text) == 0) | (draws[2] % 100 >= percent)
    for marker in astuple(markers):
        is_plain |= text.contains(marker)
    form = when(is_plain, PLAIN).when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    with_splits = limit_arrow_batch_size(documents).withColumns(
        {"form": form, "units": split_points_udf(text, *draws[:2])}
    )

    form, splits = col("form"), col("units")
    prefix_chars = splits["prefix_end"]
    middle_chars = splits["middle_end"] - splits["prefix_end"]
    prefix = lit(markers.prefix), substr(text, lit(1), prefix_chars)
    middle = lit(markers.middle), substr(text, prefix_chars + 1, middle_chars)
    suffix = lit(markers.suffix), substr(text, splits["middle_end"] + 1)
    output = when(form == PSM, concat(*prefix, *suffix, *middle))
    return with_splits.withColumns(
        {
            "units": splits["units"],
            "prefix_chars": when(form != PLAIN, prefix_chars),
            "middle_chars": when(form != PLAIN, middle_chars),
            "output": output.when(
                form == SPM, concat(*suffix, *prefix, *middle)
            ).otherwise(text),
        }
    )


def restore_original_text(
    output: Column | str = "output",
    form: Column | str = "form",
    markers: FimSentinels = FimSentinels(),
) -> Column:
    """Reconstruct the original text using only the FIM example and its form."""
    prefix_and_suffix = substring_index(output, markers.middle, 1)

    def extract_segment(start_marker: str, end_marker: str) -> Column:
        return substring_index(
            substring_index(prefix_and_suffix, start_marker, -1), end_marker, 1
        )

    middle = substring_index(output, markers.middle, -1)
    restored = concat(
        extract_segment(markers.prefix, markers.suffix),
        middle,
        extract_segment(markers.suffix, markers.prefix),
    )
    return when(to_column(form) == PLAIN, to_column(output)).otherwise(restored)


def _compute_split_points(texts: pa.Array, draws: np.ndarray, unit: str) -> np.ndarray:
    """Return three rows: each text's unit count and the code-point offsets of its two split points.

    A single skip list indexes the units of all texts.
    """
    data, offsets = strings_to_buffers(texts)
    is_unit_start = np.zeros(len(data) + 1, bool)
    is_unit_start[1:-1] = _UNIT_BOUNDARY_RULES[unit](data[:-1], data[1:])
    is_unit_start[offsets] = True
    boundaries = np.flatnonzero(is_unit_start)
    skip_list = SkipList(
        pc.utf8_length(
            buffers_to_strings(data, boundaries, pa.large_string())
        ).to_numpy()
    )

    first_units = np.searchsorted(boundaries, offsets)
    unit_counts = np.diff(first_units)
    ranks = first_units[:-1] + np.sort(draws % (unit_counts + 1), axis=0)
    text_starts = skip_list.chars_before(first_units[:-1])
    return np.stack(
        [unit_counts, *(skip_list.chars_before(rank) - text_starts for rank in ranks)]
    )
