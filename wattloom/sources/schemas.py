"""Schemas for the input feeds and the routes table."""

from pyspark.sql.types import ArrayType, LongType, StringType, StructType, TimestampType

from wattloom.operators.records import record_schema
from wattloom.sensors import SENSORS

QUEUE_MESSAGES = (
    StructType()
    .add("receipt_id", LongType())
    .add("message_id", StringType())
    .add("poll_id", LongType())
    .add("sent_at", TimestampType())
    .add("received_at", TimestampType())
    .add("body", StringType())
)
RELAYED_MESSAGES = StructType(
    [field for field in QUEUE_MESSAGES if field.name not in ("poll_id", "sent_at")]
)
LANDED_MESSAGES = StructType().add("receipt_id", LongType()).add("body", StringType())
DIRECT_ENVELOPES = StructType().add("envelope_id", LongType()).add("body", StringType())
DECODED_ENVELOPES = (
    StructType()
    .add("envelope_id", LongType())
    .add("sensor_type", StringType())
    .add("building_id", StringType())
    .add("data", ArrayType(record_schema(SENSORS)))
)
BULK_BATCHES = (
    StructType()
    .add("batch_id", LongType())
    .add("sensor_type", StringType())
    .add("records", ArrayType(StringType()))
)
SENSOR_ROUTES = (
    StructType().add("sensor_type", StringType()).add("table_name", StringType())
)
