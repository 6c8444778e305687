"""Incrementally maintain a table of episodes from late and out-of-order events."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    least,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattloom.functions.times import DAY, floor_div, period_number
from wattloom.operators.skew import salted_join
from wattloom.sensors import TIME_COL
from wattloom.session import written
from wattloom.sinks import DailyTable, DayLog
from wattloom.sinks.versioned import VersionedTable
from wattloom.streaming.runner import start

_MAX_OUTLIER_SERIES = 1000
# Sentinel in epoch microseconds, later than any event.
_END_OF_TIME = 1 << 62


@dataclass(frozen=True)
class EpisodeSpec:
    """Defines how episodes, such as alerts or sessions, are derived from a series of events with a ``recorded_at``.

    ``derive`` is the batch transformation. Episodes within a series must not overlap. Each ``starts_at`` its first
    event, depends on no event before ``needs_from``, and is unaffected by events after ``open_until``, which is null
    while the episode is open. Of the episodes that start after a new event, only the first can be affected by it.
    If only some events can start an episode, ``opens`` is the predicate that selects them.
    """

    keys: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    starts_at: Column
    needs_from: Column
    open_until: Column
    opens: Column | bool = True

    @property
    def start(self) -> Column:
        return unix_micros(self.starts_at)

    @property
    def end(self) -> Column:
        return coalesce(unix_micros(self.open_until), lit(_END_OF_TIME))


class _EpisodesByEndDay(VersionedTable):
    """A copy of an episode table, partitioned by ``open_until`` day. Open episodes have their own partition."""

    part_column = "last_day"

    def __init__(self, path: str, table: DailyTable, spec: EpisodeSpec) -> None:
        super().__init__(table.spark, path, table.schema, order=spec.keys)
        self._end = spec.end

    def part(self) -> Column:
        return floor_div(self._end, DAY).cast("string")

    def days(self) -> list[int]:
        return sorted(map(int, self.parts()))

    def read_days(self, days: Collection[int]) -> DataFrame:
        return self.read(set(map(str, days)))


class IncrementalEpisodeUpdater:
    """Keeps ``table`` equal to ``spec.derive`` applied to all ingested events, which have the given ``schema``.

    The state directory ``memory`` holds the events partitioned by day and the episodes partitioned by the last day
    that can affect them. Each series is recomputed only in the time ranges around its new events, from the log
    partitions for those days, and only partitions with changed episodes are rewritten. A reading from a reset clock
    therefore reprocesses a few days rather than everything since its timestamp.
    """

    def __init__(
        self,
        spec: EpisodeSpec,
        table: DailyTable,
        memory: str,
        schema: StructType | str,
    ) -> None:
        self.episodes, self.table = spec, table
        self._log = DayLog(table.spark, f"{memory}/facts", schema, TIME_COL, spec.keys)
        self._by_end = _EpisodesByEndDay(f"{memory}/episodes", table, spec)

    def take_in(self, events: DataFrame, commit_id: str) -> None:
        """Update the table with a batch of ``events``. After a crash, retry the same call before any other."""
        self._log.append(events.distinct(), commit_id)
        if self.table.last_commit() is None:
            self.table.replace(
                self.episodes.derive(self._log.read_days(self._log.days())),
                commit_id=commit_id,
            )
        elif self._log.days(commit_id) and not self._by_end.has_commit(commit_id):
            table_commit = self.table.last_commit()
            copy_commit = self._by_end.last_commit()
            if copy_commit is None or table_commit not in (copy_commit, commit_id):
                self._by_end.replace(self.table.read(), commit_id=table_commit)
            self._revise(commit_id)

    def _revise(self, commit_id: str) -> None:
        spec = self.episodes
        log = self._log
        keys = list(self.episodes.keys)
        columns = self.table.schema.names
        new_events_by_day = log.read_commit(commit_id).groupBy(
            *keys, period_number(TIME_COL, DAY).alias("_day")
        )
        affected_days = new_events_by_day.agg(bool_or(lit(spec.opens)).alias("_opens"))
        scan_ranges = affected_days.groupBy(*keys).agg(
            (F.min("_day") * DAY).alias("_read_from"), lit(_END_OF_TIME).alias("_until")
        )
        with (
            written(
                _filter_to_ranges(self._by_end, scan_ranges, keys, spec.end).select(
                    columns
                ),
                "episodes",
            ) as existing,
            written(
                _get_recompute_ranges(affected_days, existing, spec), "stretches"
            ) as ranges,
            written(self._changes(existing, ranges), "changes") as changes,
        ):
            # Update the copy last, so that a retry after a crash between the two writes computes the same changes.
            for target in (self.table, self._by_end):
                _apply_episode_changes(target, changes, spec, commit_id)

    def _changes(self, existing: DataFrame, ranges: DataFrame) -> DataFrame:
        """Return the episodes within ``ranges`` to insert (``_gain`` of 1) or delete (``_gain`` of -1)."""
        spec = self.episodes
        keys = self.episodes.keys
        columns = self.table.schema.names
        events = _filter_to_ranges(
            self._log, ranges, keys, unix_micros(TIME_COL)
        ).select(self._log.schema.names)
        recomputed = spec.derive(events).select(*columns, lit(1).alias("_gain"))
        combined = salted_join(
            recomputed.union(existing.withColumn("_gain", lit(-1))),
            ranges,
            keys,
            [spec.start],
        )
        in_range = combined.filter(
            (spec.start >= col("_from")) & (spec.start < col("_until"))
        )
        return (
            in_range.groupBy(*columns)
            .agg(F.sum("_gain").alias("_gain"))
            .filter(col("_gain") != 0)
        )


def start_episode_stream(
    events: DataFrame,
    spec: EpisodeSpec,
    table: DailyTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``table`` equal to ``spec.derive`` applied to all ``events`` received so far.

    State is stored in tables alongside the checkpoint rather than in Spark's state store, where
    a long series would become a single unbounded entry.
    """
    return start(
        events,
        IncrementalEpisodeUpdater(spec, table, checkpoint, events.schema).take_in,
        checkpoint,
        trigger_interval,
    )


def _get_recompute_ranges(
    affected_days: DataFrame, existing: DataFrame, spec: EpisodeSpec
) -> DataFrame:
    """Return each series' disjoint time ranges in which episodes may change. Tasks sort at most one row per day.

    Episodes that start in [``_from``, ``_until``) are derived from the events between
    ``_read_from`` and ``_until``. All bounds are in epoch microseconds.
    """
    keys, day_start = spec.keys, col("_day") * DAY
    lower_bound_cols = spec.start.alias("_from"), unix_micros(spec.needs_from).alias(
        "_read_from"
    )
    lower_bounds = existing.select(
        *keys, floor_div(spec.end, DAY).alias("_day"), *lower_bound_cols
    )
    upper_bounds = existing.select(
        *keys, (floor_div(spec.start, DAY) - 1).alias("_day"), spec.end.alias("_until")
    )
    markers = affected_days.unionByName(
        lower_bounds, allowMissingColumns=True
    ).unionByName(upper_bounds, allowMissingColumns=True)
    bound_names = ("_from", "_read_from", "_until")
    desc_window = Window.partitionBy(*keys).orderBy(desc("_day"))
    daily_bounds = markers.groupBy(*keys, "_day").agg(
        *(F.min(name).alias(name) for name in ("_opens", *bound_names))
    )
    daily_bounds = daily_bounds.withColumns(
        {name: F.min(name).over(desc_window) for name in bound_names}
    )

    overlaps_episode = col("_from") < day_start + DAY
    daily_ranges = daily_bounds.filter(
        col("_opens").isNotNull() & (col("_opens") | overlaps_episode)
    ).withColumns(
        {
            "_from": least("_from", day_start),
            "_read_from": least("_read_from", day_start),
            "_until": coalesce("_until", lit(_END_OF_TIME)),
        }
    )
    is_disjoint = col("_until") < lag("_read_from").over(desc_window)
    numbered = daily_ranges.withColumn("_apart", is_disjoint).withColumn(
        "_number", count_if("_apart").over(desc_window)
    )
    merged_bounds = (
        F.min("_from").alias("_from"),
        F.min("_read_from").alias("_read_from"),
        F.max("_until").alias("_until"),
    )
    return numbered.groupBy(*keys, "_number").agg(*merged_bounds).drop("_number")


def _filter_to_ranges(
    source: DayLog | _EpisodesByEndDay,
    ranges: DataFrame,
    keys: Sequence[str],
    time_col: Column,
) -> DataFrame:
    """Return the rows of ``source`` whose ``time_col`` is in one of their series' non-overlapping ``ranges``."""
    joined = salted_join(
        _prune_day_partitions(source, ranges, keys[0]), ranges, keys, [time_col]
    )
    return joined.filter(time_col.between(col("_read_from"), col("_until")))


def _prune_day_partitions(
    source: DayLog | _EpisodesByEndDay, ranges: DataFrame, key: str
) -> DataFrame:
    """Read the day partitions of ``source`` that overlap any of the ``ranges`` (``_read_from`` to ``_until``).

    A few outlier series may start much earlier than the rest, for example after a clock reset. Earlier partitions are
    filtered to those series by ``key``, the files' sort column, so that the scan can skip all other series.
    """
    first_day, last_day = (
        floor_div(col(bound), DAY) for bound in ("_read_from", "_until")
    )
    day_ranges = ranges.groupBy(first_day).agg(F.max(last_day)).collect()
    days = {
        day
        for day in source.days()
        if any(low <= day <= high for low, high in day_ranges)
    }
    if len(day_ranges) < 2:
        return source.read_days(days)
    earliest_series = (
        ranges.groupBy(key)
        .agg(F.min(first_day).alias("day"))
        .orderBy("day")
        .take(_MAX_OUTLIER_SERIES)
    )
    outlier_keys = [
        key_value for key_value, day in earliest_series if day < earliest_series[-1].day
    ]
    outlier_days = {day for day in days if day < earliest_series[-1].day}
    return source.read_days(days - outlier_days).union(
        source.read_days(outlier_days).filter(col(key).isin(outlier_keys))
    )


def _apply_episode_changes(
    table: VersionedTable, changes: DataFrame, spec: EpisodeSpec, commit_id: str
) -> None:
    """Delete the episodes in ``changes`` with a negative ``_gain`` and upsert the rest."""
    if not table.has_commit(commit_id) and (partitions := table.parts_of(changes)):
        join_keys = [*spec.keys, "_start"]
        columns = table.schema.names
        existing, changed = (
            df.withColumn("_start", spec.start)
            for df in (table.read(partitions), changes)
        )
        unchanged = existing.join(changed.select(join_keys), join_keys, "left_anti")
        table.replace(
            unchanged.select(columns).union(
                changes.filter("_gain > 0").select(columns)
            ),
            partitions,
            commit_id,
        )
