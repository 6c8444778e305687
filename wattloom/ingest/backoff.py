"""Scheduled retries with backoff for held queue messages, parking those that exhaust their retries."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    lit,
    when,
)

from wattloom.functions.times import to_micros, add_micros
from wattloom.ingest.acknowledgements import (
    AcknowledgementIndex,
    find_acknowledged,
    prefilter_by_identity,
)
from wattloom.ingest.replay import REPLAY
from wattloom.ingest.warehouse import (
    ALREADY_HELD,
    HELD,
    Receipt,
    Warehouse,
    get_feed_columns,
)
from wattloom.operators.skew import first_per_key
from wattloom.operators.verdicts import reject_unrouted, validate_queue_messages
from wattloom.sinks import AppendTable, new_commit_id

WAITING = "waiting"
RECOVERED = "recovered"
PARKED = "parked"
DELIVERED = "delivered"
DEFAULT_RETRY_DELAYS = (timedelta(days=1), timedelta(days=2))

_ID, _PREFIX = "message_id", f"{REPLAY}-due-"
_RETRY_STATE_SCHEMA = "message_id string, status string, attempts int, next_try_at timestamp, held_in array<string>"


class RetrySchedule:
    """Retry state (attempt counts and due times) for a queue's held messages, stored alongside its ledger.

    A message is 'waiting' once it has held deliveries and no acknowledged one, and is first due at the arrival time
    of its latest delivery. Each failed replay reschedules it by the next delay in ``waits``; once those are exhausted
    it is 'parked' (dead-lettered). It ends as 'recovered' if a replay writes it, or 'delivered' if another job does
    while it is waiting. A new held delivery resets a parked message. Deliveries without an id are ignored.

    Message bodies stay in the ledger commits that first held them; the schedule stores only the commit ids. A replay
    appends one acknowledgement to the ledger per recovered message, and nothing for the rest. Its cost scales with
    the waiting messages and the commits since the last replay, not with parked messages. Do not run replays concurrently.
    """

    def __init__(
        self,
        ledger: AppendTable,
        waits: Sequence[timedelta] = DEFAULT_RETRY_DELAYS,
        redelivered_within: timedelta | None = None,
    ) -> None:
        if not {_ID, "receipt_id", "received_at", "body"} <= set(ledger.schema.names):
            raise ValueError(
                "a schedule needs the ledger of a queue with message ids and times of receipt"
            )
        self.ledger, self.waits = ledger, tuple(waits)
        self._index = AcknowledgementIndex(ledger, _ID, redelivered_within)
        root = ledger.folder / "_retries"
        # A replay's plan lists all waiting messages, with tried_at set on those it retries. Its results store the changes.
        self._plans = AppendTable(
            ledger.spark,
            f"{root.path}/plans",
            f"{_RETRY_STATE_SCHEMA}, tried_at timestamp",
        )
        self._results = AppendTable(
            ledger.spark,
            f"{root.path}/results",
            f"{_RETRY_STATE_SCHEMA}, replay_rows long, replay int",
        )
        self._enrolled = root / "enrolled"

    def replay(
        self, warehouse: Warehouse, now: datetime, include_parked: bool = False
    ) -> Receipt:
        """Retry the messages due by ``now`` and write the first valid delivery of each, if any.

        A failed table write counts as a failed attempt. With ``include_parked``, parked messages get one more
        attempt, e.g. after a new sensor type is declared. If the previous replay crashed, this resumes it instead.
        """
        finished_commits = self._results.commit_ids()
        planned_commits = self._plans.commit_ids()
        replay_number = len(finished_commits)
        commit_id = (
            planned_commits[replay_number]
            if len(planned_commits) > replay_number
            else f"{_PREFIX}{replay_number:010d}-{new_commit_id()}"
        )
        if commit_id not in planned_commits:
            self._plans.append(
                self._plan(replay_number, now, include_parked), commit_id
            )
        plan_df = self._plans.read(commit_id)

        due_df = plan_df.filter(col("tried_at").isNotNull())
        validated_df = reject_unrouted(
            validate_queue_messages(self._held_around(due_df), warehouse.sensors),
            warehouse.destinations,
        )
        valid_df = validated_df.filter(col("reason").isNull()).withColumn(
            "body", lit(None).cast("string")
        )
        first_valid_df = first_per_key(valid_df, [_ID], ["receipt_id"]).join(
            due_df.select(_ID), _ID, "left_semi"
        )
        receipt = warehouse.commit(
            first_valid_df.withColumn(ALREADY_HELD, lit(True)), commit_id
        )
        self._results.append(
            self._changes(plan_df, commit_id).withColumn("replay", lit(replay_number)),
            commit_id,
        )
        return receipt

    def messages(self) -> DataFrame:
        """Return the state of every message ever scheduled for retry, as of the last replay.

        Each row has ``status``, ``attempts``, ``next_try_at`` (if waiting) and the number of ``replay_rows`` written.
        """
        unchanged_df = self._untried().withColumns(
            {"replay_rows": lit(0).cast("long"), "replay": lit(2**31 - 1)}
        )
        latest_df = first_per_key(
            self._results.read().unionByName(unchanged_df), [_ID], [desc("replay")]
        )
        return latest_df.drop("held_in", "replay")

    def parked_deliveries(self) -> DataFrame:
        """Return the held deliveries of parked messages, including their bodies, in the queue's schema."""
        parked_df = self._parked()
        return (
            self._held_around(parked_df)
            .join(parked_df.select(_ID), _ID, "left_semi")
            .dropDuplicates(["receipt_id"])
        )

    def _plan(
        self, replay_number: int, now: datetime, include_parked: bool
    ) -> DataFrame:
        commit_ids = set(self.ledger.commit_ids())
        new_commits = self._enrol(
            {
                commit_id
                for commit_id in commit_ids
                if not commit_id.startswith(_PREFIX)
            },
            replay_number,
        )
        rescheduled_df = (
            self._last(self._results)
            .filter(col("status") == WAITING)
            .drop("replay_rows", "replay")
        )
        waiting_df = self._untried().unionByName(rescheduled_df)
        if include_parked:
            parked_df = self._parked().withColumn("next_try_at", lit(now))
            waiting_df = waiting_df.unionByName(
                _resolve_delivery_status(
                    parked_df, self._index.among(parked_df, commit_ids)
                )
            )
        if new_commits:
            waiting_df = self._with_news(
                waiting_df, new_commits, commit_ids - new_commits
            )
        is_due = (col("status") == WAITING) & coalesce(
            col("next_try_at") <= lit(now), lit(True)
        )
        return waiting_df.withColumn("tried_at", when(is_due, lit(now)))

    def _enrol(self, commit_ids: set[str], replay_number: int) -> set[str]:
        """Return the commits that no earlier plan has processed, and record them under ``replay_number``."""
        markers = (name.partition("-") for name in self._enrolled.names())
        new_commits = commit_ids - {
            commit_id
            for plan_number, _, commit_id in markers
            if int(plan_number) < replay_number
        }
        for commit_id in new_commits:
            (self._enrolled / f"{replay_number}-{commit_id}").create()
        return new_commits

    def _with_news(
        self,
        waiting_df: DataFrame,
        new_commits: Collection[str],
        older_commits: Collection[str],
    ) -> DataFrame:
        """Upsert the messages held in ``new_commits`` into ``waiting_df`` and mark acknowledged ones as delivered."""
        new_entries_df = self.ledger.read_commits(new_commits)
        held_df = new_entries_df.filter((col("status") == HELD) & col(_ID).isNotNull())
        agg_exprs = F.max("received_at").alias("arrived"), collect_set(
            "commit_id"
        ).alias("new")
        newly_held_df = held_df.groupBy(_ID).agg(*agg_exprs)
        acknowledged_df = find_acknowledged(
            new_entries_df, held_df.select(_ID).union(waiting_df.select(_ID)), _ID
        )
        newly_held_df = newly_held_df.join(acknowledged_df, _ID, "left_anti")
        if older_commits:
            newly_held_df = newly_held_df.join(
                self._index.among(held_df, older_commits), _ID, "left_anti"
            )
        return (
            _resolve_delivery_status(waiting_df, acknowledged_df)
            .join(newly_held_df, _ID, "full")
            .select(
                _ID,
                coalesce("status", lit(WAITING)).alias("status"),
                coalesce("attempts", lit(0)).alias("attempts"),
                greatest("next_try_at", "arrived").alias("next_try_at"),
                coalesce(array_union("held_in", "new"), "held_in", "new").alias(
                    "held_in"
                ),
            )
        )

    def _changes(self, plan_df: DataFrame, commit_id: str) -> DataFrame:
        """Derive from the ledger the new state of each message that the plan retried or found already delivered."""
        written_df = self.ledger.read(commit_id).select(
            _ID, col("row_count").alias("replay_rows")
        )
        was_tried = col("tried_at").isNotNull()
        retry_delay = get(
            lit([to_micros(delay) for delay in self.waits]).cast("array<long>"),
            "attempts",
        )
        failure_status = when(retry_delay.isNull(), PARKED).otherwise(WAITING)
        status = (
            when(~was_tried, DELIVERED)
            .when(col("replay_rows").isNotNull(), RECOVERED)
            .otherwise(failure_status)
        )
        return (
            plan_df.filter(was_tried | (col("status") == DELIVERED))
            .join(written_df, _ID, "left")
            .withColumns(
                {
                    "status": status,
                    "attempts": col("attempts") + was_tried.cast("int"),
                    "next_try_at": when(
                        status == WAITING, add_micros("tried_at", retry_delay)
                    ),
                    "replay_rows": coalesce("replay_rows", lit(0)),
                }
            )
        )

    def _held_around(self, messages_df: DataFrame) -> DataFrame:
        """Read the held deliveries of ``messages_df``, plus any hash collisions, scanning only its ``held_in`` commits."""
        referenced_commits = {
            commit_id
            for (commit_id,) in messages_df.select(explode("held_in"))
            .distinct()
            .collect()
        }
        held_df = self.ledger.read_commits(
            referenced_commits & set(self.ledger.commit_ids())
        ).filter(col("status") == HELD)
        return prefilter_by_identity(
            held_df.select(get_feed_columns(self.ledger.schema)), messages_df, _ID
        )

    def _parked(self) -> DataFrame:
        """Return each parked message with all commits that hold it, even if it was reset and parked again."""
        message_commits_df = (
            self._results.read()
            .filter(col("status") == PARKED)
            .select(_ID, explode("held_in").alias("place"))
        )
        held_in_df = message_commits_df.groupBy(_ID).agg(
            collect_set("place").alias("held_in")
        )
        return (
            self.messages()
            .filter(col("status") == PARKED)
            .drop("replay_rows")
            .join(held_in_df, _ID)
        )

    def _untried(self) -> DataFrame:
        return (
            self._last(self._plans)
            .filter((col("status") == WAITING) & col("tried_at").isNull())
            .drop("tried_at")
        )

    def _last(self, table: AppendTable) -> DataFrame:
        """Read the plan or results of the last completed replay from ``table``."""
        return table.read_commits(self._results.commit_ids()[-1:])


def _resolve_delivery_status(
    messages_df: DataFrame, acknowledged_df: DataFrame
) -> DataFrame:
    """Set the status to 'delivered' for acknowledged or already delivered messages, and to 'waiting' for the rest."""
    flagged_df = messages_df.join(
        acknowledged_df.withColumn("is_acknowledged", lit(True)), _ID, "left"
    )
    is_delivered = col("is_acknowledged") | (col("status") == DELIVERED)
    return flagged_df.withColumn(
        "status", when(is_delivered, DELIVERED).otherwise(WAITING)
    ).drop("is_acknowledged")
