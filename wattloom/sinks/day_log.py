"""Streaming state storage, partitioned by day so that a micro-batch accesses only the partitions it affects."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from wattloom.folders import Folder, rename_all
from wattloom.functions.times import DAY, period_number
from wattloom.sinks.append import no_rows
from wattloom.sinks.commits import (
    as_schema,
    validate_commit_id,
    conform_to_schema,
    write_to_staging,
)

_DAY, _COMMITS = "epoch_day", "_commits"
# Sentinel partition for rows with a null timestamp, earlier than any valid epoch day.
_NULL_DATE_DAY = -(1 << 31)


class DayLog:
    """An append-only log laid out as ``epoch_day=<UTC days since 1970>/commit=<id>/``, with files sorted by ``order``.

    Reads list files only in the requested partitions, so their cost does not grow with the log's history. A crashed
    append is partially visible until it is retried with the same rows and commit ID, which a stream does before
    reading. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str,
        order: Iterable[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = as_schema(schema)
        self.folder = Folder(spark, path)
        self.time_column = time_column
        self.order = tuple(order)
        if not (self.folder.any_name() or _DAY).startswith(_DAY):
            raise ValueError(
                f"{self.folder.path} holds something other than a log by day"
            )

    def append(self, df: DataFrame, commit_id: str) -> None:
        """Append ``df`` to its daily partitions. A retry publishes only the partitions that a crash left pending."""
        commit_dir = self._record_of(commit_id)
        if not commit_dir.exists():
            partitioned_df = (
                conform_to_schema(df, self.schema, self.folder.path)
                .withColumn(_DAY, self._day())
                .hint("rebalance", _DAY)
            )
            sorted_df = partitioned_df.withColumn(
                "commit", lit(commit_id)
            ).sortWithinPartitions(_DAY, "commit", *self.order)
            staging_dir, _ = write_to_staging(sorted_df, self.folder, [_DAY, "commit"])
            commit_dir.parent.create()
            staging_dir.rename(commit_dir)
        # The emptied partition directories are left in place as a manifest of the days in this commit.
        pending_paths = [
            f"{partition}/{name}"
            for partition in commit_dir.names()
            for name in (commit_dir / partition).names()
        ]
        for path in pending_paths:
            (self.folder / path).parent.create()
        rename_all((commit_dir / path, self.folder / path) for path in pending_paths)

    def days(self, commit_id: str | None = None) -> list[int]:
        """Return the sorted epoch days that have data, optionally limited to one commit."""
        folder = self._record_of(commit_id) if commit_id else self.folder
        return sorted(int(name.removeprefix(f"{_DAY}=")) for name in folder.names())

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the partitions for a subset of ``days()``."""
        return self._read([f"{_DAY}={day}" for day in days])

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions for the days in ``df``. Distinct days are few enough to collect to the driver."""
        return self.read_days(
            {day for (day,) in df.select(self._day()).distinct().collect()}
            & set(self.days())
        )

    def read_commit(self, commit_id: str) -> DataFrame:
        return self._read(
            [f"{_DAY}={day}/commit={commit_id}" for day in self.days(commit_id)]
        )

    def _day(self) -> Column:
        return coalesce(period_number(self.time_column, DAY), lit(_NULL_DATE_DAY))

    def _record_of(self, commit_id: str) -> Folder:
        return self.folder / f"{_COMMITS}/{validate_commit_id(commit_id)}"

    def _read(self, partition_paths: Collection[str]) -> DataFrame:
        if not partition_paths:
            return no_rows(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*((self.folder / path).path for path in partition_paths))
