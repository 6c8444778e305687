"""On-disk storage for token ids, as zstandard-compressed byte or bit planes.

Ids are split into fixed-length chunks. Each chunk is transposed into planes holding one byte or one
bit of every id. Planes are compressed separately because the high-order ones are nearly constant and
compress better apart from the low-order ones. A store is a directory of ``.planes`` files and a Parquet
``manifest`` that lists them in order. All numbers in a file are little-endian:

    frames       one zstandard frame per chunk and plane
    chunk index  int64 start offset of each frame, then the end offset
    documents    int64 document ids, then the int64 start position of each document, then the end position
    footer       int64 ids per chunk, bits per plane, frame count and document count, then ``MAGIC``
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from wattloom.folders import Folder
from wattloom.llm.batches import (
    limit_arrow_batch_size,
    sanitize_text,
    chunk_by_size,
    buffers_to_strings,
)
from wattloom.llm.ordering import with_prefix_sum
from wattloom.llm.tokens import broadcast_encoder
from wattloom.session import materialize

MAGIC = b"IDPLANE1"
_FOOTER, _FOOTER_BYTES = "<4q8s", 40
_FILE_STATS_SCHEMA = "file string, task long, number long, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_IDS_PER_BATCH = 1 << 20
_TASKS_PER_SECTION = 1024


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose 32-bit ``ids`` into one row per byte (``plane_bits`` 8) or bit (1), least significant first."""
    planes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        return np.ascontiguousarray(
            np.packbits(np.unpackbits(planes, axis=1, bitorder="little").T, axis=1)
        )
    return np.ascontiguousarray(planes.T)


def from_planes(planes: np.ndarray, length: int) -> np.ndarray:
    """Reconstruct ``length`` ids from their byte or bit planes."""
    if len(planes) == 32:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=length), axis=0, bitorder="little"
        )
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class PlaneWriter:
    """Streaming writer for one file. Buffers at most one chunk of ids, plus the index."""

    def __init__(
        self, sink: pa.NativeFile, chunk_ids: int, plane_bits: int, level: int
    ) -> None:
        self._sink = sink
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._frame_offsets = [0]
        self._doc_ids = []
        self._starts = []
        self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids.append(doc_ids)
        self._starts.append(offsets[:-1] + self.n_tokens)
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> np.ndarray:
        """Flush buffered ids, write the index and footer, and return the file's document ids."""
        if len(self._waiting):
            self._write_chunk()
        doc_ids = np.concatenate(self._doc_ids)
        self._sink.write(
            np.concatenate(
                [self._frame_offsets, doc_ids, *self._starts, [self.n_tokens]]
            ).astype("<i8")
        )
        n_frames = len(self._frame_offsets) - 1
        self._sink.write(
            struct.pack(
                _FOOTER,
                self._chunk_ids,
                self._plane_bits,
                n_frames,
                len(doc_ids),
                MAGIC,
            )
        )
        return doc_ids

    def _write_chunk(self) -> None:
        chunk, self._waiting = (
            self._waiting[: self._chunk_ids],
            self._waiting[self._chunk_ids :],
        )
        for plane in to_planes(chunk, self._plane_bits):
            frame = self._compressor.compress(plane)
            self._sink.write(frame)
            self._frame_offsets.append(self._frame_offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader that fetches only the chunks covering a range of ids. Does not require Spark."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER_BYTES
        footer = source.read_at(_FOOTER_BYTES, footer_offset)
        self._chunk_ids, plane_bits, n_frames, n_docs, magic = struct.unpack(
            _FOOTER, footer
        )
        if magic != MAGIC:
            raise ValueError("not a complete file of token planes")
        index_bytes = 8 * (n_frames + 2 * n_docs + 2)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._frame_offsets, self.doc_ids, self.starts = np.split(
            index, [n_frames + 1, n_frames + 1 + n_docs]
        )
        self._source = source
        self._planes = 32 // plane_bits
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        first_chunk = start // self._chunk_ids
        last_chunk = (stop - 1) // self._chunk_ids
        chunks = [
            np.empty(0, "<u4"),
            *map(self._chunk, range(first_chunk, last_chunk + 1)),
        ]
        return np.concatenate(chunks)[
            start - first_chunk * self._chunk_ids : stop - first_chunk * self._chunk_ids
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._frame_offsets[
            chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
        ].tolist()
        frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            np.frombuffer(
                self._decompressor.decompress(
                    frames[start - offsets[0] : stop - offsets[0]]
                ),
                np.uint8,
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        return from_planes(
            np.stack(planes),
            min(self._chunk_ids, int(self.starts[-1]) - chunk_index * self._chunk_ids),
        )


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
    level: int = 3,
    file_ids: int = 1 << 27,
    plain_specials: bool = False,
) -> None:
    """Encode each ``text`` with the ``tokenizer`` file, append ``end_id``, and write the ids sorted by ``doc_id``.

    A null or empty text is stored as just ``end_id``. Rows with a duplicate ``doc_id`` are all kept, sorted by
    text; rows with a null ``doc_id`` are dropped, and other columns are ignored. Files roll over at a document
    boundary after about ``file_ids`` ids. ``path`` must not exist and must be accessible from every executor.
    Empty input produces an empty store. See ``tokens.Encoder`` for ``plain_specials``.

    Each task attempt writes uniquely named files. The manifest is written last and lists only files from
    attempts that Spark accepted, so readers never see partial output from a lost executor.
    """
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits must be 1 or 8")
    spark = documents.sparkSession
    if (folder := Folder(spark, path)).exists():
        raise FileExistsError(path)
    folder.create()
    get_encoder = broadcast_encoder(spark, tokenizer, plain_specials)
    location = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(location)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = (
            (batch["doc_id"][row_slice].to_numpy(), ids, offsets)
            for batch in batches
            for row_slice, ids, offsets in get_encoder().documents(
                batch["text"], end_id
            )
        )
        for file_index, first_batch in zip(count(), encoded_batches):
            filename = f"part-{partition_id:06d}-{file_index:03d}-{uuid.uuid4().hex[:12]}.planes"
            with filesystem.open_output_stream(f"{root}/{filename}") as sink:
                writer = PlaneWriter(sink, chunk_ids, plane_bits, level)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.add(*encoded_batch)
                    if writer.n_tokens >= file_ids:
                        break
                doc_ids = writer.finish()
            entry = dict(
                file=filename,
                task=partition_id,
                number=file_index,
                first_doc_id=doc_ids[0],
                last_doc_id=doc_ids[-1],
            )
            yield pa.RecordBatch.from_pylist(
                [entry | dict(n_docs=len(doc_ids), n_tokens=writer.n_tokens)]
            )

    texts = limit_arrow_batch_size(documents).select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sorted_texts = (
        texts.dropna(subset="doc_id")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    file_stats = materialize(
        sorted_texts.mapInArrow(write_partition, _FILE_STATS_SCHEMA), "token-files"
    )
    section = floor(col("task") / _TASKS_PER_SECTION)
    manifest = with_prefix_sum(
        file_stats, [], section, ["task", "number"], col("n_tokens"), "start"
    )
    manifest.drop("task", "number").write.parquet(f"{folder.path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each ``file`` with its ``doc_id`` range, document and token counts, and ``start`` offset."""
    return spark.read.parquet(f"{str(path).rstrip('/')}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, and token ``ids`` as little-endian uint32 bytes."""
    files = read_manifest(spark, path).select("file", "start")
    partitioned = files.repartitionByRange(max(1, files.count()), "start")
    return partitioned.mapInArrow(
        partial(_read_document_batches, Folder(spark, path).uri()),
        "doc_id long, start long, ids binary",
    )


def _read_document_batches(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(location)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
            reader = PlaneReader(source)
            for row_slice in chunk_by_size(np.diff(reader.starts), _IDS_PER_BATCH):
                starts = reader.starts[row_slice.start : row_slice.stop + 1]
                ids = buffers_to_strings(
                    reader.read(starts[0], starts[-1]),
                    4 * (starts - starts[0]),
                    pa.large_binary(),
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[row_slice],
                        "start": starts[:-1] + entry["start"],
                        "ids": ids.cast(pa.binary()),
                    }
                )
