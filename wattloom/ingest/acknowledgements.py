"""Lookup of previously acknowledged messages without rescanning the ledger's history."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from datetime import timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    every,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattloom.folders import Folder
from wattloom.functions.times import to_micros
from wattloom.ingest.warehouse import ACKED
from wattloom.sinks import AppendTable, no_rows
from wattloom.sinks.commits import write_to_staging

IDS_PER_BUCKET = 1 << 19
# Upper bounds on the buckets, hashes and ids, respectively, that a lookup collects or broadcasts.
_MOST_BUCKETS = 1 << 16
_HASHES = 1 << 23
_MOST_PROBES = 1000
_RECEIVED_AT_COLUMN = "received_at"
# Compaction rewrites a segment only if the merged segment is at least this many times as large.
_SEGMENT_GROWTH_FACTOR = 8


def prefilter_by_identity(
    df: DataFrame, lookup_df: DataFrame, identity: str
) -> DataFrame:
    """Filter ``df`` to the ids in ``lookup_df`` without shuffling it. Hash collisions may leave false positives."""
    hashes_df = broadcast(
        lookup_df.select(_hash_bucket(identity, _HASHES).alias("_hash")).distinct()
    )
    return df.join(
        hashes_df, _hash_bucket(identity, _HASHES) == col("_hash"), "left_semi"
    )


def find_acknowledged(
    ledger: DataFrame, lookup_df: DataFrame, identity: str
) -> DataFrame:
    """Return the distinct ids acknowledged in ``ledger`` that are in ``lookup_df``, plus any hash collisions."""
    return prefilter_by_identity(
        ledger.filter(col("status") == ACKED).select(identity), lookup_df, identity
    ).distinct()


class _Segment(NamedTuple):
    """Metadata for the index segment covering additions ``first`` to ``last``.

    ``ids`` is its id count, and ``latest`` is its latest delivery time, if known.
    """

    first: int
    last: int
    ids: int
    buckets: int
    latest: int | None

    @classmethod
    def named(cls, name: str) -> _Segment:
        return cls(*(int(value) if value else None for value in name.split("_")))

    @property
    def name(self) -> str:
        return "_".join("" if value is None else str(value) for value in self)


class AcknowledgementIndex:
    """A data-skipping index of the ``identity`` of every acknowledged message, stored alongside the ledger.

    Each ledger commit is read once. A lookup adds any unindexed commits as one segment, hash-partitioned into
    buckets of about ``ids_per_bucket`` ids, each a sorted Parquet file with a Bloom filter. A lookup reads only the
    buckets for its ids. Within those it skips files by min/max id, which prunes history when ids increase over
    time, and, for lookups of up to a thousand messages, by Bloom filter.

    A large set of random ids hits every bucket. However, if the queue is known to redeliver messages only within
    ``redelivered_within``, segments that ended before that window are skipped entirely, so the cost stays constant.

    The newest segments are compacted into a new one once they are small relative to their combined size, so segment
    count and write amplification grow only logarithmically with history. Segments from different periods are never
    merged. A single rename publishes a segment and supersedes those merged into it. Do not run lookups concurrently.
    """

    def __init__(
        self,
        ledger: AppendTable,
        identity: str,
        redelivered_within: timedelta | None = None,
        ids_per_bucket: int = IDS_PER_BUCKET,
    ) -> None:
        self.ledger, self.identity = ledger, identity
        self.redelivered_within = redelivered_within
        self.ids_per_bucket = ids_per_bucket
        self.folder = ledger.folder / f"_acknowledged/{identity}"
        self.schema = StructType([ledger.schema[identity], ledger.schema["commit_id"]])

    def among(self, lookup_df: DataFrame, commit_ids: Collection[str]) -> DataFrame:
        """Return distinct acknowledged ids, including at least those in ``lookup_df`` acknowledged by ``commit_ids``.

        Acknowledgements from withdrawn commits are ignored.
        """
        id_col = col(self.identity)
        buckets, min_id, max_id, id_count, min_received_at = lookup_df.agg(
            collect_set(_hash_bucket(self.identity, _MOST_BUCKETS)),
            F.min(id_col),
            F.max(id_col),
            count(id_col),
            _received_at_bound(lookup_df, F.min),
        ).first()
        if id_count and (
            unindexed_commits := set(commit_ids) - set((self.folder / "_read").names())
        ):
            self._add(unindexed_commits)
        paths = {
            f"{self.folder.path}/{segment.name}/bucket={bucket % segment.buckets}"
            for segment in self._segments()
            if self._may_know(segment, min_received_at)
            for bucket in buckets
        }
        if not (id_count and paths):
            return no_rows(self.ledger.spark, self.schema).select(id_col)

        is_candidate = id_col.between(min_id, max_id) & ~col("commit_id").isin(
            self.ledger.withdrawn_ids()
        )
        if id_count <= _MOST_PROBES:
            is_candidate &= id_col.isin(
                [
                    message_id
                    for (message_id,) in lookup_df.select(id_col).dropna().collect()
                ]
            )
        return prefilter_by_identity(
            self._read(paths).filter(is_candidate).select(id_col),
            lookup_df,
            self.identity,
        ).distinct()

    def superseded(self) -> list[str]:
        """Return the paths of superseded segments, which a cleanup job can delete when no replay is running."""
        superseded_names = set(self.folder.names()) - {
            segment.name for segment in self._segments()
        }
        return [(self.folder / name).path for name in sorted(superseded_names)]

    def _segments(self) -> list[_Segment]:
        """Return the segments not superseded by compaction, oldest first."""
        active_segments: list[_Segment] = []
        for segment in sorted(
            map(_Segment.named, self.folder.names()), key=lambda s: (s.first, -s.last)
        ):
            if not active_segments or segment.last > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _may_know(self, segment: _Segment, min_received_at: int | None) -> bool:
        """Check whether a segment could contain a message redelivered at or after ``min_received_at``."""
        if (
            self.redelivered_within is None
            or segment.latest is None
            or min_received_at is None
        ):
            return True
        return segment.latest >= min_received_at - to_micros(self.redelivered_within)

    def _add(self, commit_ids: Collection[str]) -> None:
        """Publish a segment, then mark its commits as indexed. A crash in between only causes harmless reindexing."""
        acknowledged_df = self.ledger.read_commits(commit_ids).filter(
            col("status") == ACKED
        )
        row_count, max_received_at = acknowledged_df.agg(
            count("*"), _received_at_bound(acknowledged_df, F.max)
        ).first()
        if row_count:
            active_segments = self._segments()
            sequence_number = active_segments[-1].last + 1 if active_segments else 0
            segments_to_merge = self._worth_merging(
                [
                    *active_segments,
                    _Segment(
                        sequence_number, sequence_number, row_count, 0, max_received_at
                    ),
                ]
            )
            id_count = sum(segment.ids for segment in segments_to_merge)
            num_buckets = min(
                _MOST_BUCKETS,
                1 << (math.ceil(id_count / self.ids_per_bucket) - 1).bit_length(),
            )
            max_received_at = (
                None
                if max_received_at is None
                else max(segment.latest for segment in segments_to_merge)
            )
            existing_df = self._read(
                [
                    (self.folder / segment.name).path
                    for segment in segments_to_merge[:-1]
                ]
            )
            entries_df = acknowledged_df.select(self.schema.names).union(existing_df)
            self._publish(
                _Segment(
                    segments_to_merge[0].first,
                    sequence_number,
                    id_count,
                    num_buckets,
                    max_received_at,
                ),
                entries_df,
            )
        for commit_id in commit_ids:
            (self.folder / f"_read/{commit_id}").create()

    def _worth_merging(self, segments: list[_Segment]) -> list[_Segment]:
        """Select the segments to compact, always including the newest.

        The selection starts at the oldest segment of the same period that is small relative to those after it.
        """
        selected, id_count = segments[-1:], 0
        period = self._period(segments[-1])
        for num_segments, segment in enumerate(
            takewhile(lambda s: self._period(s) == period, reversed(segments)), 1
        ):
            id_count += segment.ids
            if _SEGMENT_GROWTH_FACTOR * segment.ids <= id_count:
                selected = segments[-num_segments:]
        return selected

    def _period(self, segment: _Segment) -> int | None:
        if segment.latest is None:
            return None
        return (
            segment.latest // to_micros(self.redelivered_within)
            if self.redelivered_within
            else 0
        )

    def _publish(self, segment: _Segment, entries_df: DataFrame) -> None:
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{self.identity}": "true",
            f"parquet.bloom.filter.expected.ndv#{self.identity}": str(
                math.ceil(segment.ids / segment.buckets)
            ),
            f"parquet.bloom.filter.fpp#{self.identity}": "0.0001",
            "parquet.bloom.filter.max.bytes": str(8 * IDS_PER_BUCKET),
        }
        bucketed_df = entries_df.distinct().withColumn(
            "bucket", _hash_bucket(self.identity, segment.buckets)
        )
        sorted_df = bucketed_df.repartition(
            segment.buckets, "bucket"
        ).sortWithinPartitions("bucket", self.identity)
        staging_dir, _ = write_to_staging(
            sorted_df, self.folder, ["bucket"], options=bloom_filter_options
        )
        for empty_bucket in {
            f"bucket={bucket}" for bucket in range(segment.buckets)
        } - set(staging_dir.names()):
            (staging_dir / empty_bucket).create()
        staging_dir.rename(self.folder / segment.name)

    def _read(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return no_rows(self.ledger.spark, self.schema)
        return (
            self.ledger.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*sorted(paths))
        )


def _received_at_bound(df: DataFrame, agg_func: Callable[[Column], Column]) -> Column:
    """Build an aggregate for the min or max delivery time in microseconds, which is null if any row lacks one."""
    received_micros = (
        unix_micros(_RECEIVED_AT_COLUMN)
        if _RECEIVED_AT_COLUMN in df.columns
        else lit(None).cast("long")
    )
    return when(every(received_micros.isNotNull()), agg_func(received_micros))


def _hash_bucket(identity: str, num_buckets: int) -> Column:
    return pmod(xxhash64(identity), lit(num_buckets)).cast("int")
