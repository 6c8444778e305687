"""Deduplicate redelivered messages, regardless of how long ago they were first received."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_substr,
    sha2,
    timestamp_micros,
    unhex,
    unix_date,
)

from wattloom.functions.times import DAY
from wattloom.operators.skew import first_per_key
from wattloom.session import cached
from wattloom.sinks import DayLog

_DAY, _DIGEST = "body_day", "digest"


class MessageDeduplicator:
    """Deduplicates messages against a table of hashes of every message ID and body seen so far.

    The table is partitioned by the first date found in the body. All deliveries of a message share that date, so
    each batch is only compared with its matching partitions, and hashes never need to expire.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DayLog(spark, path, f"{_DIGEST} binary, {_DAY} timestamp", _DAY)

    @contextmanager
    def first_deliveries(
        self, deliveries_df: DataFrame, commit_id: str
    ) -> Iterator[DataFrame]:
        """Record a batch's hashes and yield the first delivery of each new message. Retries yield the same rows."""
        column_hashes = (
            coalesce(sha2(name, 256), lit("null")) for name in ("message_id", "body")
        )
        body_date = regexp_substr("body", lit(r"\d{4}-\d\d-\d\d")).try_cast("date")
        day_start = timestamp_micros(unix_date(body_date).cast("long") * DAY)
        keyed_df = deliveries_df.withColumns(
            {_DIGEST: unhex(sha2(concat(*column_hashes), 256)), _DAY: day_start}
        )
        with cached(
            first_per_key(keyed_df, [_DIGEST], ["receipt_id"])
        ) as deduplicated_df:
            new_digests_df = deduplicated_df.select(_DIGEST, _DAY).join(
                self.table.read_matching(deduplicated_df), _DIGEST, "left_anti"
            )
            self.table.append(new_digests_df, commit_id)
            yield deduplicated_df.join(
                self.table.read_commit(commit_id), _DIGEST, "left_semi"
            ).select(deliveries_df.columns)
