"""Streaming consumers that ingest queue messages into the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from wattloom.ingest import Receipt, Warehouse
from wattloom.operators.verdicts import reject_unrouted, validate_queue_messages
from wattloom.session import written
from wattloom.streaming.landing import LandingFolder
from wattloom.streaming.outages import CircuitBreaker, CircuitBreakerWarehouse
from wattloom.streaming.redeliveries import MessageDeduplicator
from wattloom.streaming.runner import start

INGEST_METRICS_NAME = "ingest"
CommitCallback = Callable[[Receipt], object]


def consume_queue(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    breaker: CircuitBreaker | None = None,
    on_commit: CommitCallback | None = None,
) -> StreamingQuery:
    """Ingest a stream of deliveries into the warehouse, with one append per sensor type and micro-batch.

    The checkpoint advances only after a batch's readings and then its ledger rows are written.
    Invalid messages and table write failures don't stop the stream: the affected deliveries are quarantined in the
    ledger for ``replay_held``. With a ``breaker``, writes to a repeatedly failing table are paused, and the stream
    backfills it once it recovers. Queue redeliveries are not deduplicated.

    Progress reports include the observed metrics 'ingest': a batch's ``deliveries``, how many were ``refused`` as
    invalid or unrouted, and the ``<type>_rows`` in the accepted ones. These match the ledger's counts. The
    ``Receipt`` passed to ``on_commit`` after each batch shows whether each table write succeeded.
    """
    write_batch = _make_batch_writer(warehouse, breaker, on_commit)

    def process_batch(validated_df: DataFrame, commit_id: str) -> None:
        with written(validated_df, "verdicts") as snapshot_df:
            write_batch(snapshot_df, commit_id)

    return start(
        _parse_with_metrics(messages, warehouse), process_batch, checkpoint, every
    )


def consume_queue_once(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    breaker: CircuitBreaker | None = None,
    on_commit: CommitCallback | None = None,
) -> StreamingQuery:
    """Like ``consume_queue``, but deduplicate deliveries by message ID and body.

    The query uses no state store. A table in the checkpoint directory stores each message's hash, never its body.
    Duplicates are dropped before parsing, so per-type counts are only reported to ``on_commit``.
    """
    deduplicator = MessageDeduplicator(messages.sparkSession, f"{checkpoint}/seen")
    write_batch = _make_batch_writer(warehouse, breaker, on_commit)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        with (
            deduplicator.first_deliveries(batch_df, commit_id) as new_df,
            warehouse.snapshot(
                validate_queue_messages(new_df, warehouse.sensors)
            ) as snapshot_df,
        ):
            write_batch(snapshot_df, commit_id)

    return start(messages, process_batch, checkpoint, every)


def consume_landing(
    landing: LandingFolder,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    breaker: CircuitBreaker | None = None,
    on_commit: CommitCallback | None = None,
) -> StreamingQuery:
    """Like ``consume_queue``, but read from a landing directory and archive each file once its batch is committed.

    A failure before the commit leaves the batch's files in place. After a later failure, the restarted stream
    skips the write and archives the remaining files.
    """
    write_batch = _make_batch_writer(warehouse, breaker, on_commit)

    def process_batch(validated_df: DataFrame, commit_id: str) -> None:
        if not landing.manifest.has_commit(commit_id):
            with written(validated_df, "verdicts") as snapshot_df:
                landing.record(snapshot_df, write_batch(snapshot_df, commit_id))
        landing.release(commit_id)

    return start(
        _parse_with_metrics(landing.stream(), warehouse),
        process_batch,
        checkpoint,
        every,
    )


def drain_landing(
    landing: LandingFolder,
    warehouse: Warehouse,
    checkpoint: str,
    breaker: CircuitBreaker | None = None,
    on_commit: CommitCallback | None = None,
) -> DataFrame:
    """Ingest and archive all available files, including empty ones, and return ``landing.files()``."""
    consume_landing(
        landing, warehouse, checkpoint, None, breaker, on_commit
    ).awaitTermination()
    landing.release_empty()
    return landing.files()


def _parse_with_metrics(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    validated_df = reject_unrouted(
        validate_queue_messages(messages, warehouse.sensors), warehouse.destinations
    )
    accepted_type = when(col("reason").isNull(), col("sensor_type"))
    row_counts = (
        coalesce(
            F.sum(when(accepted_type == sensor_type, col("record_count"))), lit(0)
        ).alias(f"{sensor_type}_rows")
        for sensor_type in warehouse.destinations
    )
    return validated_df.observe(
        INGEST_METRICS_NAME,
        count("*").alias("deliveries"),
        count("reason").alias("refused"),
        *row_counts,
    )


def _make_batch_writer(
    warehouse: Warehouse,
    breaker: CircuitBreaker | None,
    on_commit: CommitCallback | None,
) -> Callable[[DataFrame, str], Receipt]:
    """Return a function that commits a validated batch and passes its receipt to ``on_commit``.

    If the batch was already committed before a crash, the receipt is recovered from the ledger.
    """
    sink = CircuitBreakerWarehouse(warehouse, breaker) if breaker else warehouse

    def write_batch(validated_df: DataFrame, commit_id: str) -> Receipt:
        receipt = sink.commit_snapshot(validated_df, commit_id)
        if not (receipt.rows_written or receipt.held):
            receipt = warehouse.receipt(commit_id)
        if on_commit:
            on_commit(receipt)
        return receipt

    return write_batch
