"""Versioned Parquet tables that are updated by overwriting partitions, such as UTC days."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType, StructType

from wattloom.folders import Folder
from wattloom.functions.times import utc_day
from wattloom.session import cached
from wattloom.sinks.append import no_rows
from wattloom.sinks.commits import (
    as_schema,
    validate_commit_id,
    conform_to_schema,
    new_commit_id,
    write_to_staging,
)

NULL_DATE_PARTITION = "none"


class VersionedTable(ABC):
    """A copy-on-write table laid out as ``version=<n>-<commit id>/<partition column>=<value>/``.

    Each commit atomically writes the affected partitions as a new version, and reads use the latest version
    of each partition. Write cost therefore scales with the affected partitions rather than the table size.
    Each file is sorted by the columns in ``order``. Concurrent writers are not supported.
    """

    part_column: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = as_schema(schema)
        self.folder = Folder(spark, path)
        self.order = order
        self._listings: dict[str, list[str]] = {}

    @abstractmethod
    def part(self) -> Column:
        """Return the partition expression. Its cardinality must be low enough to collect to the driver."""

    def parts(self) -> list[str]:
        return sorted(self._newest())

    def parts_of(self, *dfs: DataFrame) -> list[str]:
        """Return the distinct partition values in ``dfs``."""
        partitions_df = dfs[0].select(self.part())
        for df in dfs[1:]:
            partitions_df = partitions_df.union(df.select(self.part()))
        return [partition for (partition,) in partitions_df.distinct().collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``. Other partitions are pruned before their files are listed."""
        paths = [
            path
            for partition, path in self._newest().items()
            if partitions is None or partition in partitions
        ]
        return self._read(paths) if paths else no_rows(self.spark, self.schema)

    def has_commit(self, commit_id: str) -> bool:
        return any(
            version.partition("-")[2] == commit_id for version in self.folder.names()
        )

    def last_commit(self) -> str | None:
        versions = self.folder.names()
        return versions[-1].partition("-")[2] if versions else None

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        commit_id: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite ``partitions``, or the whole table, with ``df`` and return the number of rows written.

        ``check`` validates the staged rows before they are published and can abort the commit by raising.
        """
        commit_id = validate_commit_id(commit_id or new_commit_id())
        partition_col = self.part_column
        version_dir = (
            self.folder / f"version={self._last_number() + 1:010d}-{commit_id}"
        )
        partitioned_df = conform_to_schema(
            df, self.schema, self.folder.path
        ).withColumn(partition_col, self.part())
        # Rebalance to keep the file count per partition low while still splitting large partitions across tasks.
        sorted_df = partitioned_df.hint(
            "rebalance", partition_col
        ).sortWithinPartitions(partition_col, *self.order)
        staging_dir, row_count = write_to_staging(
            sorted_df, self.folder, [partition_col]
        )
        written_partitions = {
            name.removeprefix(f"{partition_col}=") for name in staging_dir.names()
        }
        if partitions is not None and not written_partitions <= set(partitions):
            raise ValueError(
                f"{self.folder.path}: rows for other parts than those to replace: {written_partitions - set(partitions)}"
            )
        for empty_partition in (
            set(self.parts() if partitions is None else partitions) - written_partitions
        ):
            (staging_dir / f"{partition_col}={empty_partition}").create()
        if check:
            check(self._read([staging_dir.path]))
        staging_dir.rename(version_dir)
        return row_count

    def upsert(
        self, df: DataFrame, key: Sequence[str], commit_id: str | None = None
    ) -> None:
        """Insert ``df``, replacing all existing rows with a matching ``key``. The key must determine the partition."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df.select(*key), list(key), "left_anti"
            ).unionByName(updates_df)

        self.merge(df, apply_updates, commit_id)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit_id: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing rows of those partitions, df)``."""
        if not self.folder.names():
            self.replace(df, commit_id=commit_id)
            return
        with cached(df.select(self.schema.names)) as updates_df:
            if partitions := self.parts_of(updates_df):
                self.replace(
                    merge_fn(self.read(partitions), updates_df), partitions, commit_id
                )

    def superseded(self) -> list[str]:
        """Return obsolete partition directories, which a cleanup job can delete once no reader needs them."""
        active_paths = set(self._newest().values())
        return [path for _, path in self._part_folders() if path not in active_paths]

    def _last_number(self) -> int:
        versions = self.folder.names()
        return (
            int(versions[-1].removeprefix("version=").partition("-")[0])
            if versions
            else 0
        )

    def _part_folders(self) -> list[tuple[str, str]]:
        versions = self.folder.names()
        # Published versions are immutable, so their directory listings can be cached.
        for version in set(versions) - self._listings.keys():
            self._listings[version] = (self.folder / version).names()
        return [
            (
                name.removeprefix(f"{self.part_column}="),
                f"{self.folder.path}/{version}/{name}",
            )
            for version in versions
            for name in self._listings[version]
        ]

    def _newest(self) -> dict[str, str]:
        return dict(self._part_folders())

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class DailyTable(VersionedTable):
    """A table partitioned by the UTC date of ``time_column``, which bounds the partition count. Nulls go to 'none'."""

    part_column = "utc_day"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, time_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.time_column = time_column

    def part(self) -> Column:
        is_date = isinstance(self.schema[self.time_column].dataType, DateType)
        day = col(self.time_column) if is_date else utc_day(self.time_column)
        return coalesce(day.cast("string"), lit(NULL_DATE_PARTITION))
