"""Jobs that ingest feeds into one table per sensor type and record the outcome of every input row."""

from wattloom.ingest.backoff import RetrySchedule
from wattloom.ingest.batch import (
    IngestError,
    ingest_batches,
    ingest_decoded,
    ingest_envelopes,
    ingest_messages,
    ingest_polls,
    poll_outcomes,
)
from wattloom.ingest.deployment import ingest_into_catalog, ingest_into_paths
from wattloom.ingest.feeds import FEEDS, QUEUE, Feed
from wattloom.ingest.warehouse import Receipt, Warehouse, ledger_schema

__all__ = [
    "FEEDS",
    "QUEUE",
    "Feed",
    "IngestError",
    "Receipt",
    "RetrySchedule",
    "Warehouse",
    "ingest_batches",
    "ingest_decoded",
    "ingest_envelopes",
    "ingest_into_catalog",
    "ingest_into_paths",
    "ingest_messages",
    "ingest_polls",
    "ledger_schema",
    "poll_outcomes",
]
