"""A landing directory for incoming message files, which are archived once their messages are committed."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from wattloom.folders import Folder, rename_all
from wattloom.ingest import Receipt
from wattloom.sinks import AppendTable, new_commit_id
from wattloom.sources.queue import BYTES_PER_BATCH, stream_messages
from wattloom.sources.schemas import QUEUE_MESSAGES
from wattloom.streaming.runner import parse_batch_id

_MANIFEST = "commit_id string, batch long, file string, file_bytes long, deliveries long, held long, rows_written long"


class LandingFolder:
    """Message files under ``path``, read recursively and oldest first in batches of at most ``bytes_per_batch``.

    A larger file gets its own batch. Once a batch is committed, its files are renamed, unchanged, into
    ``<archive>/<commit id>/``, so the archive must be on the same file system. This keeps the cost of listing the
    landing directory proportional to the backlog. The ``<archive>/_manifest`` table records each file's results.

    Files must be created atomically, for example by a rename, and have unique names. The stream skips names it
    has already seen and leaves those files in place. Nothing is ever deleted or overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: str,
        file_format: str = "json",
        schema: StructType = QUEUE_MESSAGES,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> None:
        self.spark = spark
        self.file_format = file_format
        self.schema = schema
        self.bytes_per_batch = bytes_per_batch
        self.folder = Folder(spark, path)
        self.archive = Folder(spark, archive)
        landing_uri = f"{self.folder.uri()}/"
        archive_uri = f"{self.archive.uri()}/"
        if (
            urlsplit(landing_uri)[:2] != urlsplit(archive_uri)[:2]
            or landing_uri.startswith(archive_uri)
            or archive_uri.startswith(landing_uri)
        ):
            raise ValueError(
                f"{archive} must be on the file system of {path}, and neither inside the other"
            )
        self.manifest = AppendTable(
            spark, f"{self.archive.path}/_manifest/files", _MANIFEST
        )

    def stream(self) -> DataFrame:
        """Stream deliveries with their source ``file``, relative to the landing directory, and ``file_bytes``."""
        messages_df = stream_messages(
            self.spark,
            self.folder.path,
            self.file_format,
            self.schema,
            None,
            self.bytes_per_batch,
            nested=True,
        )
        return messages_df.select("*", *_file_columns(self.folder))

    def record(self, validated_df: DataFrame, receipt: Receipt) -> None:
        """Append per-file counts for a committed batch to the manifest, using the write results in ``receipt``."""
        record_count = col("record_count")
        is_acked = col("reason").isNull() & (
            (record_count == 0) | col("sensor_type").isin(list(receipt.rows_written))
        )
        file_stats_df = validated_df.groupBy("file", "file_bytes").agg(
            count("*").alias("deliveries"),
            count_if(~is_acked).alias("held"),
            F.sum(when(is_acked, record_count).otherwise(0)).alias("rows_written"),
        )
        batch_number = lit(parse_batch_id(receipt.commit_id) + 1).cast("long")
        batch_columns = {"commit_id": lit(receipt.commit_id), "batch": batch_number}
        self.manifest.append(
            file_stats_df.withColumns(batch_columns), receipt.commit_id
        )

    def release(self, commit_id: str) -> None:
        """Archive the remaining files of a batch in the manifest. The batch size limit bounds the names collected."""
        self._move(
            [
                name
                for (name,) in self.manifest.read(commit_id).select("file").collect()
            ],
            commit_id,
        )

    def release_empty(self) -> None:
        """Archive files with no messages, which never appear in a batch. This scans all remaining files."""
        if file_names := self.folder.file_names():
            reader = (
                self.spark.read.format(self.file_format)
                .schema(self.schema)
                .option("recursiveFileLookup", True)
            )
            non_empty_files = (
                reader.load(self.folder.path)
                .select(_file_columns(self.folder)[0])
                .distinct()
                .collect()
            )
            self._move(
                set(file_names) - {name for (name,) in non_empty_files},
                f"empty-{new_commit_id()}",
            )

    def files(self) -> DataFrame:
        """Return the manifest with an ``archived`` flag.

        A file counts as archived if it is in the archive with its recorded size and not in the landing directory.
        """
        manifest_df = self.manifest.read()
        in_landing = lit(True).alias("is_here")
        if not self.archive.exists():
            return manifest_df.withColumn("archived", lit(False))
        commit_id, file_name = (split("file", "/", 2)[i] for i in range(2))
        archive_df = self._listing(self.archive).filter(col("file").contains("/"))
        archive_df = archive_df.select(
            commit_id.alias("commit_id"),
            file_name.alias("file"),
            "file_bytes",
            lit(True).alias("is_kept"),
        )
        joined_df = manifest_df.join(
            archive_df, ["commit_id", "file", "file_bytes"], "left"
        )
        joined_df = joined_df.join(
            self._listing(self.folder).select("file", in_landing), "file", "left"
        )
        is_archived = col("is_kept").isNotNull() & col("is_here").isNull()
        return joined_df.select(*manifest_df.columns, is_archived.alias("archived"))

    def _listing(self, folder: Folder) -> DataFrame:
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder.path)
        )
        return files_df.select(*_file_columns(folder))

    def _move(self, file_names: Collection[str], subdir: str) -> None:
        target_dir = self.archive / subdir
        pending_files = sorted(set(file_names) - set(target_dir.file_names()))
        for parent in {name.rpartition("/")[0] for name in pending_files}:
            (target_dir / parent).create()
        rename_all((self.folder / name, target_dir / name) for name in pending_files)


def _file_columns(folder: Folder) -> tuple[Column, Column]:
    """Return ``file`` (relative to ``folder``) and ``file_bytes`` columns. Spark reports paths as encoded URIs."""
    encoded_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    start_pos = len(unquote(urlsplit(folder.uri()).path).rstrip("/")) + 2
    return substr(path, lit(start_pos)).alias("file"), col("_metadata.file_size").alias(
        "file_bytes"
    )
