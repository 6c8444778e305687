"""A merge-on-read table with one current row per key, for updates spread across the whole key space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.operators.skew import first_per_key
from wattloom.sinks.append import AppendTable

_WHOLE, _CHANGES = "whole", "changes"


class LatestTable:
    """A table that keeps the first row per ``key``, ranked by ``order``, across all writes.

    Each write appends its deduplicated rows as a delta, and reads merge the deltas with the latest snapshot. The
    table is compacted into a new snapshot once the deltas exceed the snapshot's size or their count reaches
    ``max_deltas``. Writes are idempotent, so retries are safe. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[Column],
        max_deltas: int = 256,
    ) -> None:
        self._log = AppendTable(spark, path, schema)
        self.schema = self._log.schema
        self.key = key
        self.order = order
        self.most_changes = max_deltas

    def offer(self, df: DataFrame) -> None:
        active_commits = self._current()
        df = df.select(self.schema.names)
        snapshot_size, *delta_sizes = [
            self._log.folder_of(commit_id).size() for commit_id in active_commits
        ] or [-1]
        commit_type = (
            _WHOLE
            if sum(delta_sizes) > snapshot_size or len(delta_sizes) >= self.most_changes
            else _CHANGES
        )
        if commit_type == _WHOLE:
            df = df.union(self._log.read_commits(active_commits))
        version = int(active_commits[-1].partition("-")[0]) + 1 if active_commits else 0
        self._log.append(
            first_per_key(df, self.key, self.order), f"{version:010d}-{commit_type}"
        )

    def read(self) -> DataFrame:
        df = self._log.read_commits(active_commits := self._current())
        return (
            first_per_key(df, self.key, self.order) if len(active_commits) > 1 else df
        )

    def superseded(self) -> list[str]:
        """Return obsolete commit directories, which a cleanup job can delete once no reader needs them."""
        return [
            self._log.folder_of(commit_id).path
            for commit_id in sorted(set(self._log.commit_ids()) - set(self._current()))
        ]

    def _current(self) -> list[str]:
        """Return the commit IDs of the latest snapshot and all subsequent deltas."""
        commit_ids = self._log.commit_ids()
        return commit_ids[
            max(
                (
                    i
                    for i, commit_id in enumerate(commit_ids)
                    if commit_id.endswith(_WHOLE)
                ),
                default=0,
            ) :
        ]
