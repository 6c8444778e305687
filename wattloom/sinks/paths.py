"""Path-based tables stored in a configurable format and readable by any standard reader of that format."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, explode_outer, json_object_keys, lit, trim
from pyspark.sql.types import StructType

from wattloom.folders import Folder, rename_all
from wattloom.session import observe_row_count
from wattloom.sinks.append import WITHDRAWN, no_rows
from wattloom.sinks.catalog import COMMIT_ID_COL, resolve_stored_schema
from wattloom.sinks.commits import (
    SchemaMismatch,
    validate_commit_id,
    validate_schema,
    conform_to_schema,
    new_commit_id,
    get_write_failure_reason,
    write_to_staging,
)

# Without these read and write options, the text formats lose microseconds, whitespace or empty strings.
_INSTANTS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_QUOTED = {"header": "true", "escape": '"'}
_UNTRIMMED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {
    "json": {**_INSTANTS, "ignoreNullFields": "false"},
    "csv": {**_INSTANTS, **_QUOTED, **_UNTRIMMED},
}
# CSV writes null as an empty field. A Unicode noncharacter as nullValue stops quoted empty strings being read as null.
READ_OPTIONS = {
    "csv": {**_QUOTED, "multiLine": "true", "lineSep": "\n", "nullValue": "\ufffe"}
}

FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
_INSPECTED_LINES = 1000


class IncompleteAppendError(RuntimeError):
    """An append was committed but not all its files were published. Quarantining its rows would create duplicates."""


def path_table(
    spark: SparkSession, path: str, schema: StructType, table_format: str = "parquet"
) -> FileTable | ConnectorTable:
    """Return a ``FileTable`` at ``path`` if the format is in ``FILE_FORMATS``, otherwise a ``ConnectorTable``."""
    return (FileTable if table_format in FILE_FORMATS else ConnectorTable)(
        spark, path, schema, table_format
    )


class FileTable:
    """A flat directory of data files, possibly shared with other writers, that can be read directly by path.

    An append is written to a hidden staging directory and committed by renaming it to ``_commits/<commit id>``. Its
    files are then moved into the table, and the empty directory remains as a commit marker. An uncommitted append
    is therefore never visible, and a retry only moves the files left behind by a crash. Readers may see a partial
    append until all files have been moved.

    Values round-trip exactly, except for two time ranges that Spark shifts in ORC files: the last second of 1969
    and the ten days skipped by the Gregorian calendar in October 1582.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.folder = Folder(spark, path)
        self.name = self.folder.path
        self._layout: StructType | None = None

    def check(self) -> StructType:
        """Validate that the path is unused or holds a compatible table, and return the schema in stored column order.

        Spark does not enforce a schema when appending files. Only one file is inspected, and the result is cached.
        JSON and CSV don't store types, so only their column names are compared.
        """
        if self._layout is None and self.folder.exists():
            name = self.folder.any_name()
            if self.folder.is_file() or (name and not (self.folder / name).is_file()):
                raise SchemaMismatch(f"{self.name} is not a flat folder of files")
            if name:
                self._layout = self._layout_of(self.folder / name)
        return self._layout or self.schema

    def append(self, rows: DataFrame, commit_id: str | None = None) -> int:
        commit_id, row_count = commit_id or new_commit_id(), 0
        rows = conform_to_schema(rows, self.check(), self.name)
        commit_dir = self._commit_folder(commit_id)
        if not commit_dir.exists():
            options = WRITE_OPTIONS.get(self.file_format, {})
            staging_dir, row_count = write_to_staging(
                rows, self.folder, file_format=self.file_format, options=options
            )
            commit_dir.parent.create()
            staging_dir.rename(commit_dir)
        try:
            rename_all(
                (
                    commit_dir / name,
                    self.folder / (_commit_file_prefix(commit_id) + name),
                )
                for name in commit_dir.names()
            )
        except Exception as error:
            raise IncompleteAppendError(
                f"{self.name}: append {commit_id} again to move its remaining files"
            ) from error
        return row_count

    def withdraw(self, commit_id: str) -> bool:
        """Move a commit's files to ``_withdrawn`` and return whether there were any. Its ID cannot be reused."""
        commit_dir = self._commit_folder(commit_id)
        withdrawn_dir = self.folder / f"{WITHDRAWN}/{commit_id}"
        moves = [
            (commit_dir / name, withdrawn_dir / name) for name in commit_dir.names()
        ]
        published_files = (
            name
            for name in self.folder.names()
            if name.startswith(_commit_file_prefix(commit_id))
        )
        moves += [
            (self.folder / name, withdrawn_dir / name) for name in published_files
        ]
        if moves:
            withdrawn_dir.create()
            rename_all(moves)
        return bool(moves)

    def has_commit(self, commit_id: str) -> bool:
        return self._commit_folder(commit_id).exists()

    def read(self, commit_id: str | None = None) -> DataFrame:
        if not self.folder.exists():
            return no_rows(self.spark, self.schema)
        file_glob = f"{_commit_file_prefix(commit_id)}*" if commit_id else "*"
        reader = self._reader().schema(self.check()).option("pathGlobFilter", file_glob)
        return reader.load(self.folder.path).select(self.schema.names)

    def _commit_folder(self, commit_id: str) -> Folder:
        return self.folder / f"_commits/{validate_commit_id(commit_id)}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(
            **READ_OPTIONS.get(self.file_format, {})
        )

    def _layout_of(self, file: Folder) -> StructType:
        try:
            is_text = self.file_format in WRITE_OPTIONS
            actual_schema = (
                self._columns_in_text()
                if is_text
                else self._reader().load(file.path).schema
            )
        except Exception as error:
            if not get_write_failure_reason(error):
                raise
            raise SchemaMismatch(
                f"{self.name} cannot be read as {self.file_format}"
            ) from error
        validate_schema(actual_schema, self.schema, self.name)
        return StructType([self.schema[name] for name in actual_schema.names])

    def _columns_in_text(self) -> StructType:
        """Infer the columns from the CSV header or a sample of JSON lines. JSON may omit null fields."""
        lines_df = self.spark.read.text(self.folder.path).filter(trim("value") != "")
        if self.file_format == "csv":
            column_names = (lines_df.first() or [",".join(self.schema.names)])[0].split(
                ","
            )
        else:
            keys_df = (
                lines_df.limit(_INSPECTED_LINES)
                .select(explode_outer(json_object_keys("value")))
                .distinct()
            )
            column_names = dict.fromkeys(
                [
                    *self.schema.names,
                    *(key or "(no object)" for (key,) in keys_df.collect()),
                ]
            )
        inferred_schema = StructType()
        for name in column_names:
            inferred_schema.add(
                name,
                self.schema[name].dataType if name in self.schema.names else "string",
            )
        return inferred_schema


class ConnectorTable:
    """An existing path-based table in a transactional format, such as Iceberg or Delta Lake.

    If the table has an extra string column ``commit_id``, it is used to make appends idempotent; these formats
    resolve the lookup from file statistics. Without it, a retry after a crash can write duplicate rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, table_format: str
    ) -> None:
        self.spark = spark
        self.name = str(path)
        self.schema = schema
        self.table_format = table_format

    def check(self) -> StructType:
        """Validate that the table exists with the expected schema, and return it with ``commit_id`` if present."""
        return resolve_stored_schema(self._load().schema, self.schema, self.name)

    def append(self, rows: DataFrame, commit_id: str | None = None) -> int:
        stored_schema = self.check()
        commit_id = commit_id or new_commit_id()
        rows, get_row_count = observe_row_count(
            conform_to_schema(
                rows.withColumn(COMMIT_ID_COL, lit(commit_id)), stored_schema, self.name
            )
        )
        if COMMIT_ID_COL in stored_schema.names and not self.read(commit_id).isEmpty():
            return 0
        rows.write.format(self.table_format).mode("append").save(self.name)
        return get_row_count()

    def read(self, commit_id: str | None = None) -> DataFrame:
        df = self._load()
        return (df.filter(col(COMMIT_ID_COL) == commit_id) if commit_id else df).select(
            self.schema.names
        )

    def _load(self) -> DataFrame:
        return self.spark.read.format(self.table_format).load(self.name)


def _commit_file_prefix(commit_id: str) -> str:
    return f"commit-{validate_commit_id(commit_id)}."
