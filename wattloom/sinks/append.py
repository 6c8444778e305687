"""Append-only Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, lit, regexp_extract, when
from pyspark.sql.types import StructType

from wattloom.folders import Folder
from wattloom.sinks.commits import (
    as_schema,
    validate_commit_id,
    validate_schema,
    conform_to_schema,
    new_commit_id,
    write_to_staging,
)

_COMMIT_PREFIX = "commit="
WITHDRAWN, _SCHEMAS = "_withdrawn", "_schemas"


class Destination(Protocol):
    """Interface for sinks that readings can be appended to."""

    name: str

    def append(self, df: DataFrame, commit_id: str | None = None) -> int:
        """Append ``df`` and return the number of rows written. A no-op if ``commit_id`` was already committed."""

    def read(self, commit_id: str | None = None) -> DataFrame:
        """Read all rows, or only those of ``commit_id`` if given."""


class AppendTable:
    """A Parquet table with one subdirectory per append, named after its commit ID.

    Appends are idempotent per commit ID, which makes retries safe. Any pre-existing Parquet files
    in the table directory remain part of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        name: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = as_schema(schema)
        self.partition_by = tuple(partition_by)
        self.folder = Folder(spark, path)
        self.name = name or self.folder.path
        self._schema_is_checked = False

    def append(self, df: DataFrame, commit_id: str | None = None) -> int:
        commit_id = commit_id or new_commit_id()
        if self.has_commit(commit_id):
            return 0
        self._check_stored_schema()
        staging_dir, row_count = write_to_staging(
            conform_to_schema(df, self.schema, self.name),
            self.folder,
            self.partition_by,
        )
        staging_dir.rename(self.folder_of(commit_id))
        return row_count

    def withdraw(self, commit_id: str) -> bool:
        """Roll back one commit without reading its data, and return whether it was still in the table.

        Its files move to ``_withdrawn`` and its ID stays reserved, so a late retry cannot reapply it.
        """
        if not (commit_dir := self.folder_of(commit_id)).exists():
            return False
        (self.folder / WITHDRAWN).create()
        commit_dir.rename(self.folder_of(commit_id, WITHDRAWN))
        return True

    def widen(self, schema: StructType) -> None:
        """Evolve the schema by adding columns, which are null for existing rows. No files are rewritten.

        Subsequent appends that use the old schema are rejected.
        """
        stored_schema = self._stored_schema() or self._in_files(self.schema)
        validate_schema(
            stored_schema,
            StructType(
                [field for field in schema if field.name in stored_schema.names]
            ),
            self.name,
        )
        if len(stored_schema) < len(self._in_files(schema)):
            (schemas_dir := self.folder / _SCHEMAS).create()
            staging_dir, _ = write_to_staging(
                no_rows(self.spark, self._in_files(schema)), self.folder
            )
            staging_dir.rename(schemas_dir / f"{len(schemas_dir.names()):06d}")
        self.schema = schema

    def copy_to(self, path: str, predicate: Column) -> AppendTable:
        """Atomically copy the rows matching ``predicate`` to a new table at ``path``.

        Rows keep their commit ID, and all IDs stay reserved, including withdrawn ones. Hidden files are not copied.
        """
        target_table = AppendTable(
            self.spark, path, self.schema, partition_by=self.partition_by
        )
        if target_table.folder.exists():
            raise FileExistsError(target_table.folder.path)
        partition_pattern = "[^/]*/" * len(self.partition_by)
        commit_id = regexp_extract(
            input_file_name(),
            rf"/{_COMMIT_PREFIX}([\w-]+)/{partition_pattern}[^/]*$",
            1,
        )
        commit_id = when(commit_id == "", "inherited").otherwise(commit_id)
        filtered_df = self.read().filter(predicate).withColumn("commit", commit_id)
        staging_dir = Folder(
            self.spark, f"{target_table.folder.path}.{new_commit_id()}"
        )
        filtered_df.write.partitionBy("commit", *self.partition_by).parquet(
            staging_dir.path
        )
        for empty_commit_id in set(self.commit_ids()) - set(_commit_ids(staging_dir)):
            (staging_dir / (_COMMIT_PREFIX + empty_commit_id)).create()
        for withdrawn_id in self.withdrawn_ids():
            (staging_dir / f"{WITHDRAWN}/{_COMMIT_PREFIX}{withdrawn_id}").create()
        staging_dir.rename(target_table.folder)
        return target_table

    def has_commit(self, commit_id: str) -> bool:
        return (
            self.folder_of(commit_id).exists()
            or self.folder_of(commit_id, WITHDRAWN).exists()
        )

    def commit_ids(self) -> list[str]:
        return _commit_ids(self.folder)

    def withdrawn_ids(self) -> list[str]:
        return _commit_ids(self.folder / WITHDRAWN)

    def read(self, commit_id: str | None = None) -> DataFrame:
        folder = self.folder_of(commit_id) if commit_id else self.folder
        if not folder.exists():
            return no_rows(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", not self.partition_by
        )
        return reader.parquet(folder.path).select(self.schema.names)

    def read_commits(self, commit_ids: Collection[str]) -> DataFrame:
        """Read a subset of ``commit_ids()`` without listing the files of other commits."""
        if not commit_ids:
            return no_rows(self.spark, self.schema)
        paths = [self.folder_of(commit_id).path for commit_id in sorted(commit_ids)]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)

    def folder_of(self, commit_id: str, subdir: str | None = None) -> Folder:
        return (self.folder / subdir if subdir else self.folder) / (
            _COMMIT_PREFIX + validate_commit_id(commit_id)
        )

    def _in_files(self, schema: StructType) -> StructType:
        return StructType(
            [field for field in schema if field.name not in self.partition_by]
        )

    def _stored_schema(self) -> StructType | None:
        """Return the latest schema recorded by ``widen``, falling back to the schema of any data file."""
        schema_versions = (self.folder / _SCHEMAS).names()
        sample_file = _find_any_file(
            self.folder / f"{_SCHEMAS}/{schema_versions[-1]}"
            if schema_versions
            else self.folder
        )
        return self.spark.read.parquet(sample_file.path).schema if sample_file else None

    def _check_stored_schema(self) -> None:
        """Validate against the stored schema before appending, since Parquet directories don't enforce one."""
        if not self._schema_is_checked:
            if stored_schema := self._stored_schema():
                validate_schema(stored_schema, self._in_files(self.schema), self.name)
            self._schema_is_checked = True


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def _commit_ids(folder: Folder) -> list[str]:
    return [
        name.removeprefix(_COMMIT_PREFIX)
        for name in folder.names()
        if name.startswith(_COMMIT_PREFIX)
    ]


def _find_any_file(folder: Folder) -> Folder | None:
    for name in folder.names():
        entry = folder / name
        found = entry if entry.is_file() else _find_any_file(entry)
        if found:
            return found
    return None
