"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wattloom.llm.batches import (
    WordCache,
    lengths_to_offsets,
    strings_to_buffers,
    buffers_to_strings,
    chunk_texts,
)

_RUN_BYTES = 8 << 20
_BYTES_PER_CALL = 32 << 10
# Every three-part concatenation of these is encoded to detect tokenizers whose tokens span word boundaries.
_PROBE_PARTS = ["the", "Été", "12", " ", "\n", ".", ",", "'s", "\u00a0", "\u0301", "字"]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper that caches ids per distinct word and produces the same ids as encoding whole texts.

    No special tokens are added. A special token that appears literally in a text maps to its id, as it does in
    the underlying tokenizer. With ``plain_specials`` it is treated as ordinary text, so a document cannot inject
    an end-of-document token. Falls back to encoding whole texts if the tokenizer's tokens can span words.
    """

    def __init__(self, definition: str, plain_specials: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_each)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(
            map(
                "".join,
                product(_PROBE_PARTS, _PROBE_PARTS + added_tokens, _PROBE_PARTS),
            ),
            pa.string(),
        )
        self.by_words = self._encode_by_words(probe_texts).equals(
            self._encode_each(probe_texts)
        )

    def documents(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, document offsets) per chunk of ``texts``, appending ``end_id`` to each text."""
        for chunk in chunk_texts(texts, _RUN_BYTES):
            encoded = (
                self._encode_by_words(texts[chunk])
                if self.by_words
                else self._encode_each(texts[chunk])
            )
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            yield chunk, np.insert(
                encoded.values.to_numpy(), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in chunk_texts(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = strings_to_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_words = self._memo(
            buffers_to_strings(data, boundaries, pa.large_string())
        )
        return pa.ListArray.from_arrays(
            encoded_words.offsets.take(np.searchsorted(boundaries, offsets)),
            encoded_words.values,
        )


def broadcast_encoder(
    spark: SparkSession, path: str, plain_specials: bool = False
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get an ``Encoder``.

    Only the driver needs access to ``path``. Workers retain broadcast values across tasks, so the encoder
    and its word cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_cache = broadcast_state.value
        if "encoder" not in worker_cache:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_cache["encoder"] = Encoder(
                worker_cache["definition"], plain_specials
            )
        return worker_cache["encoder"]

    return get_encoder


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the word boundaries in UTF-8 ``data``.

    A boundary is where a space or newline follows a visible character, or a period or comma follows an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_boundary
