"""Feed definitions: the schema, ingestion job and deduplication key of each feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from wattloom.ingest import batch
from wattloom.ingest.warehouse import Receipt
from wattloom.sources import schemas


@dataclass(frozen=True)
class Feed:
    """An input feed. The first column of ``schema`` is the row id; rows with the same ``identity`` are one message."""

    schema: StructType
    ingest: Callable[..., Receipt]
    identity: str

    def row_by_row(self) -> Feed:
        """Return a copy that treats each row as a separate message, so that a replay retries every held row."""
        return replace(self, identity=self.schema.names[0])


QUEUE = Feed(schemas.QUEUE_MESSAGES, batch.ingest_messages, "message_id")

FEEDS = {
    "queue": QUEUE,
    "polls": Feed(schemas.QUEUE_MESSAGES, batch.ingest_polls, "message_id"),
    "relayed": Feed(schemas.RELAYED_MESSAGES, batch.ingest_messages, "message_id"),
    "landed": Feed(schemas.LANDED_MESSAGES, batch.ingest_messages, "receipt_id"),
    "direct": Feed(schemas.DIRECT_ENVELOPES, batch.ingest_envelopes, "envelope_id"),
    "decoded": Feed(schemas.DECODED_ENVELOPES, batch.ingest_decoded, "envelope_id"),
    "bulk": Feed(schemas.BULK_BATCHES, batch.ingest_batches, "batch_id"),
}
