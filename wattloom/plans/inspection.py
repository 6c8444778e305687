"""Jobs that inspect and profile the input feeds without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.audit import messages, records, timing
from wattloom.operators.verdicts import queue_readings
from wattloom.sensors import GAS, GEMS, HEAT, IAQ, TEST, SensorType
from wattloom.session import new_scratch_path
from wattloom.sinks import AppendTable
from wattloom.sources.dataset import Dataset


def readings_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electricity readings from valid queue deliveries, in the target table's schema."""
    return _load_queue_readings(spark, data_dir, GEMS)


def readings_iaq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air-quality readings from valid queue deliveries, in the target table's schema."""
    return _load_queue_readings(spark, data_dir, IAQ)


def readings_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat readings from valid queue deliveries, in the target table's schema."""
    return _load_queue_readings(spark, data_dir, HEAT)


def readings_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas readings from valid queue deliveries, in the target table's schema."""
    return _load_queue_readings(spark, data_dir, GAS)


def readings_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test readings from valid queue deliveries, in the target table's schema."""
    return _load_queue_readings(spark, data_dir, TEST)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the envelope fields of every queue message body, regardless of sensor type."""
    return messages.describe_envelopes(Dataset(spark, data_dir).queue_messages())


def require_envelope_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct envelopes missing a type tag, building or payload, and which fields are missing."""
    return messages.find_incomplete_envelopes(
        Dataset(spark, data_dir).direct_envelopes()
    )


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries and records that would be batched into one append, per hour and known sensor type."""
    return messages.summarize_hourly_traffic(Dataset(spark, data_dir).queue_messages())


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten queue messages of known sensor types into one row per raw record."""
    return records.flatten_payloads(Dataset(spark, data_dir).queue_messages())


def parse_recorded_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string in the queue with its parsed value."""
    return records.profile_timestamp_strings(Dataset(spark, data_dir).queue_messages())


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize queue traffic per type tag, with its destination or the reason it is unroutable."""
    dataset = Dataset(spark, data_dir)
    return messages.summarize_traffic_by_route(
        dataset.queue_messages(), dataset.routes()
    )


def classify_direct_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct envelopes that cannot be ingested, with the rejection reason and error class."""
    dataset = Dataset(spark, data_dir)
    return messages.find_rejected_envelopes(
        dataset.direct_envelopes(), dataset.routes()
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid records that block queue messages to a quarantine table, and return its contents."""
    return _write_and_read_back(
        records.find_invalid_records(Dataset(spark, data_dir).queue_messages()),
        "quarantine",
    )


def validate_record_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued records against the declared record models and return the violations."""
    return records.find_model_violations(Dataset(spark, data_dir).queue_messages())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record keys that producers actually send, per type tag."""
    return records.detect_schema_drift(Dataset(spark, data_dir).queue_messages())


def repair_held_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that can be recovered from invalid deliveries."""
    return records.repair_readings(Dataset(spark, data_dir).queue_messages())


def poison_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repeatedly redelivered invalid messages to a dead-letter table, and return its contents."""
    return _write_and_read_back(
        messages.find_poison_messages(Dataset(spark, data_dir).deliveries()),
        "dead-letters",
    )


def building_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report building ID mismatches between queued records and their envelopes."""
    return messages.find_building_mismatches(Dataset(spark, data_dir).queue_messages())


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows caused by queue redeliveries, per sensor type and day."""
    return messages.summarize_redeliveries(Dataset(spark, data_dir).queue_messages())


def heavy_hitter_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings that account for a large share of the queued readings."""
    return messages.find_heavy_hitters(Dataset(spark, data_dir).queue_messages())


def stratified_message_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 50 deliveries per sensor type, plus 50 held (invalid) deliveries."""
    return messages.sample_by_stratum(Dataset(spark, data_dir).queue_messages())


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and how far out of order readings arrive, per sensor type and day."""
    return timing.compute_ingest_lag(Dataset(spark, data_dir).queue_messages())


def queue_backlog_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of messages waiting in the queue at each minute."""
    return timing.compute_backlog_by_minute(Dataset(spark, data_dir).deliveries())


def _load_queue_readings(
    spark: SparkSession, data_dir: str, sensor: SensorType
) -> DataFrame:
    return queue_readings(Dataset(spark, data_dir).queue_messages(), sensor).select(
        *sensor.fields
    )


def _write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    table = AppendTable(
        df.sparkSession, new_scratch_path(df.sparkSession, label), df.schema
    )
    table.append(df)
    return table.read()
