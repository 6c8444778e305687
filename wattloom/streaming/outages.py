"""Per-destination circuit breakers that keep ingestion running during a table outage and backfill on recovery."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from wattloom.ingest.acknowledgements import find_acknowledged
from wattloom.ingest.replay import REPLAY
from wattloom.ingest.warehouse import (
    ALREADY_HELD,
    SINK_REASONS,
    Receipt,
    Warehouse,
    get_feed_columns,
)
from wattloom.operators.verdicts import reject_unrouted, validate_queue_messages
from wattloom.session import written
from wattloom.sinks import AppendTable

log = logging.getLogger(__name__)

IDLE = "idle"
PAUSED = "paused"
FAILED = "failed"
WRITTEN = "written"
_OUTAGE_JOURNAL_SCHEMA = (
    "sensor_type string, batch long, status string, rows_arrived long, rows_written long, rows_waiting long,"
    " failures long, failed_in long, waiting_since long"
)


@dataclass(frozen=True)
class CircuitBreaker:
    """After ``failures`` consecutive failed writes, skip a table for the ``rest`` batches after its latest failure."""

    failures: int = 2
    rest: int = 2

    def __post_init__(self) -> None:
        if self.failures < 1 or self.rest < 0:
            raise ValueError(
                "a table rests for zero or more batches, after one or more failures"
            )


@dataclass(frozen=True)
class _DestinationState:
    """A row of the outage journal. Batch numbers start at 1, so 0 means never."""

    sensor_type: str
    batch: int = 0
    status: str = IDLE
    rows_arrived: int = 0
    rows_written: int = 0
    rows_waiting: int = 0
    failures: int = 0
    failed_in: int = 0
    waiting_since: int = 0


def outage_journal_table(warehouse: Warehouse) -> AppendTable:
    """Return the table that records circuit breaker state per ``batch`` and destination.

    ``status`` is 'idle' with nothing to write, 'paused' while the circuit is open, otherwise 'failed' or 'written'.
    Each row also has the counts of arrived, written and pending readings, the consecutive ``failures``, the batch
    of the latest failure (``failed_in``) and the batch of the oldest pending reading (``waiting_since``).
    """
    return AppendTable(
        warehouse.ledger.spark,
        f"{warehouse.ledger.folder.path}/_outages",
        _OUTAGE_JOURNAL_SCHEMA,
    )


class CircuitBreakerWarehouse:
    """A warehouse wrapper that backs off from failing tables and backfills them once they recover.

    Readings that cannot be written are quarantined in the ledger, with each delivery recorded once however long
    the outage lasts. Each attempt is a single append of all new and pending readings, which are acknowledged only
    if it succeeds. Failures are detected only by write attempts and persist across restarts in
    ``outage_journal_table``. A replay may clear pending deliveries between batches, but must not run during one.
    """

    def __init__(self, warehouse: Warehouse, breaker: CircuitBreaker) -> None:
        self.warehouse = warehouse
        self.breaker = breaker
        self._journal = outage_journal_table(warehouse)
        journal_ids = self._journal.commit_ids()
        self._commit_ids = [journal_id.partition("-")[2] for journal_id in journal_ids]
        latest_rows = self._journal.read_commits(journal_ids[-1:]).collect()
        latest_states = {
            row.sensor_type: _DestinationState(**row.asDict()) for row in latest_rows
        }
        self._conditions = [
            latest_states.get(sensor_type, _DestinationState(sensor_type))
            for sensor_type in warehouse.destinations
        ]

    def commit_snapshot(self, validated_df: DataFrame, commit_id: str) -> Receipt:
        """Commit a batch like ``Warehouse.commit_snapshot``, applying the circuit breaker.

        The receipt includes backfilled readings in ``rows_written``, but only new deliveries in ``held``.
        """
        if self._commit_ids[-1:] == [commit_id]:
            return Receipt(commit_id)
        batch_number = len(self._commit_ids) + 1
        new_df = reject_unrouted(validated_df, self.warehouse.destinations)
        paused_types = [
            state.sensor_type
            for state in self._conditions
            if self._rests(state, batch_number)
        ]
        is_paused = col("sensor_type").isin(paused_types) & (col("record_count") > 0)
        batch_df = new_df.withColumn(
            "reason", coalesce("reason", when(is_paused, "sink_paused"))
        )
        retry_states = [
            state
            for state in self._conditions
            if state.rows_waiting and state.sensor_type not in paused_types
        ]

        arrived_counts, retried_counts = _count_readings_by_type(new_df), {}
        if retry_states:
            with written(
                validate_queue_messages(
                    self._waiting_deliveries(retry_states), self.warehouse.sensors
                ),
                "waiting",
            ) as pending_df:
                retried_counts = _count_readings_by_type(pending_df)
                combined_df = batch_df.unionByName(
                    pending_df.withColumn(ALREADY_HELD, lit(True)),
                    allowMissingColumns=True,
                )
                receipt = self.warehouse.commit_snapshot(combined_df, commit_id)
        else:
            receipt = self.warehouse.commit_snapshot(batch_df, commit_id)

        # If this batch was acknowledged before a crash, its row counts are only available from the ledger.
        written_counts = (
            receipt.rows_written or self.warehouse.receipt(commit_id).rows_written
        )
        next_states = [
            self._advanced(
                state,
                batch_number,
                *(
                    counts.get(state.sensor_type, 0)
                    for counts in (arrived_counts, retried_counts, written_counts)
                ),
            )
            for state in self._conditions
        ]
        self._note(next_states, batch_number, commit_id)
        return receipt

    def _rests(self, state: _DestinationState, batch_number: int) -> bool:
        return (
            state.failures >= self.breaker.failures
            and batch_number - state.failed_in <= self.breaker.rest
        )

    def _advanced(
        self,
        state: _DestinationState,
        batch_number: int,
        rows_arrived: int,
        rows_retried: int,
        rows_written: int,
    ) -> _DestinationState:
        if rows_written:
            return _DestinationState(
                state.sensor_type, batch_number, WRITTEN, rows_arrived, rows_written
            )
        is_paused = self._rests(state, batch_number)
        rows_waiting = rows_arrived + (
            state.rows_waiting if is_paused else rows_retried
        )
        waiting_since = (state.waiting_since or batch_number) if rows_waiting else 0
        next_state = replace(
            state,
            batch=batch_number,
            rows_arrived=rows_arrived,
            rows_written=0,
            rows_waiting=rows_waiting,
            waiting_since=waiting_since,
        )
        if is_paused or not rows_waiting:
            return replace(next_state, status=PAUSED if rows_waiting else IDLE)
        log.warning(
            "%s failed %d times in a row; %d readings wait",
            state.sensor_type,
            state.failures + 1,
            rows_waiting,
        )
        return replace(
            next_state,
            status=FAILED,
            failures=state.failures + 1,
            failed_in=batch_number,
        )

    def _waiting_deliveries(self, states: list[_DestinationState]) -> DataFrame:
        """Return the pending deliveries for these destinations, reading only the batches since each outage began."""
        ledger = self.warehouse.ledger
        columns = get_feed_columns(self.warehouse.ledger.schema)
        ledger_commit_ids = set(ledger.commit_ids())

        def read_pending(state: _DestinationState) -> DataFrame:
            ledger_df = ledger.read_commits(
                ledger_commit_ids.intersection(
                    self._commit_ids[state.waiting_since - 1 :]
                )
            )
            return ledger_df.filter(
                col("reason").isin(*SINK_REASONS)
                & (col("sensor_type") == state.sensor_type)
            )

        pending_df = reduce(DataFrame.union, map(read_pending, states)).select(columns)
        replays_df = ledger.read_commits(
            [
                commit_id
                for commit_id in ledger_commit_ids
                if commit_id.startswith(f"{REPLAY}-")
            ]
        )
        return pending_df.join(
            find_acknowledged(replays_df, pending_df, columns[0]),
            columns[0],
            "left_anti",
        )

    def _note(
        self, states: list[_DestinationState], batch_number: int, commit_id: str
    ) -> None:
        schema = self._journal.schema
        rows = [asdict(state) for state in states]
        arrow_table = pa.table(
            {name: [row[name] for row in rows] for name in schema.names}
        )
        journal_df = self._journal.spark.createDataFrame(arrow_table, schema).coalesce(
            1
        )
        self._journal.append(journal_df, f"{batch_number:010d}-{commit_id}")
        self._conditions = states
        self._commit_ids.append(commit_id)


def _count_readings_by_type(validated_df: DataFrame) -> dict[str, int]:
    return dict(
        validated_df.filter(col("reason").isNull())
        .groupBy("sensor_type")
        .sum("record_count")
        .collect()
    )
