"""Batch ingestion of envelopes, record batches and queue deliveries.

Each job returns the ``Receipt`` of its commit and records the outcome of every input row in the ledger.
Passing the ``commit_id`` of a crashed run resumes that run. If a table write fails, the job writes
the remaining tables and the ledger, then raises ``IngestError``. With ``strict`` it also raises if
any input was held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from wattloom.ingest.warehouse import ACKED, Receipt, Warehouse
from wattloom.operators.records import is_known_type
from wattloom.operators.skew import SALT, hash_salt
from wattloom.operators.verdicts import (
    reject_unrouted,
    validate_bulk_batches,
    validate_decoded_envelopes,
    validate_direct_envelopes,
    validate_queue_messages,
)
from wattloom.session import cached, materialize, written

_POLL_GROUP_KEYS = ("poll_id", "sensor_type")
_SALTED_POLL_KEYS = (*_POLL_GROUP_KEYS, SALT)


class IngestError(Exception):
    """Raised when a job holds input that the caller expected to be written. ``replay_held`` can ingest it later."""

    def __init__(self, receipt: Receipt) -> None:
        super().__init__(f"commit {receipt.commit_id} held {receipt.held}")
        self.receipt = receipt


def ingest_envelopes(
    envelopes: DataFrame,
    warehouse: Warehouse,
    commit_id: str | None = None,
    strict: bool = False,
) -> Receipt:
    """Ingest envelopes given as JSON strings in ``body``. Each envelope is all-or-nothing."""
    return _commit(
        validate_direct_envelopes(envelopes, warehouse.sensors),
        warehouse,
        commit_id,
        strict,
    )


def ingest_decoded(
    envelopes: DataFrame,
    warehouse: Warehouse,
    commit_id: str | None = None,
    strict: bool = False,
) -> Receipt:
    """Ingest envelopes given as ``sensor_type``, ``building_id`` and an array of structs, ``data``."""
    return _commit(
        validate_decoded_envelopes(envelopes, warehouse.sensors),
        warehouse,
        commit_id,
        strict,
    )


def ingest_batches(
    batches: DataFrame,
    warehouse: Warehouse,
    commit_id: str | None = None,
    strict: bool = False,
) -> Receipt:
    """Ingest batches of JSON ``records`` that share a ``sensor_type`` and have no envelope. Each batch is all-or-nothing."""
    return _commit(
        validate_bulk_batches(batches, warehouse.sensors), warehouse, commit_id, strict
    )


def ingest_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    commit_id: str | None = None,
    strict: bool = False,
) -> Receipt:
    """Ingest queue deliveries, validating each one independently."""
    return _commit(
        validate_queue_messages(messages, warehouse.sensors),
        warehouse,
        commit_id,
        strict,
    )


def ingest_polls(
    messages: DataFrame,
    warehouse: Warehouse,
    commit_id: str | None = None,
    strict: bool = False,
) -> Receipt:
    """Ingest queue deliveries, treating each group with the same poll and sensor type as all-or-nothing.

    Valid deliveries in a failed group are held with the reason 'group_failed'.
    """
    # Salt the group key to avoid skew, so that a very large poll is spread across tasks.
    salted_df = validate_queue_messages(messages, warehouse.sensors).withColumn(
        SALT, hash_salt("receipt_id")
    )
    with cached(salted_df.repartition(*_SALTED_POLL_KEYS)) as salted_df:
        has_invalid = bool_or(col("reason").isNotNull())
        failed_groups_df = (
            salted_df.filter(is_known_type(col("sensor_type"), warehouse.sensors))
            .groupBy(*_SALTED_POLL_KEYS)
            .agg(has_invalid.alias("faulty"))
            .select(
                *_SALTED_POLL_KEYS,
                bool_or("faulty")
                .over(Window.partitionBy(*_POLL_GROUP_KEYS))
                .alias("failed"),
            )
            .filter("failed")
        )
        reason = coalesce("reason", when(col("failed"), "group_failed"))
        # Every step of the commit reruns this join. Both sides are co-partitioned, so it needs no shuffle or sort,
        # and each task builds a hash table of only the failed keys in its own partition.
        with cached(
            materialize(failed_groups_df, "failed-polls").repartition(
                *_SALTED_POLL_KEYS
            )
        ) as failed_groups_df:
            flagged_df = salted_df.join(
                failed_groups_df.hint("shuffle_hash"), list(_SALTED_POLL_KEYS), "left"
            )
            receipt = warehouse.commit_snapshot(
                flagged_df.withColumn("reason", reason).drop(SALT, "failed"), commit_id
            )
    return _check_receipt(receipt, strict)


def ingest_first_valid(
    messages: DataFrame,
    warehouse: Warehouse,
    commit_id: str | None = None,
    identity: str = "message_id",
) -> Receipt:
    """Deduplicate deliveries by ``identity``, writing only the first valid, routable one.

    Later valid, routable deliveries are held with the reason 'superseded'.
    """
    validated_df = reject_unrouted(
        validate_queue_messages(messages, warehouse.sensors), warehouse.destinations
    )
    with written(validated_df, "verdicts") as snapshot_df:
        first_valid_df = (
            snapshot_df.filter(col("reason").isNull())
            .groupBy(identity)
            .agg(F.min("receipt_id").alias("receipt_id"))
        )
        selected_df = materialize(
            first_valid_df.select("receipt_id", lit(True).alias("is_chosen")),
            "first-sound",
        )
        reason = coalesce("reason", when(col("is_chosen").isNull(), "superseded"))
        result_df = (
            snapshot_df.join(selected_df, "receipt_id", "left")
            .withColumn("reason", reason)
            .drop("is_chosen")
        )
        return _check_receipt(
            warehouse.commit_snapshot(result_df, commit_id), strict=False
        )


def poll_outcomes(warehouse: Warehouse, commit_id: str | None = None) -> DataFrame:
    """Summarize the ledger's delivery outcomes per poll and known sensor type.

    A missing payload counts as one record: the one that caused its group to fail.
    """
    record_count = when(col("reason") == "missing_field", 1).otherwise(
        col("record_count")
    )
    summary_df = (
        warehouse.ledger.read(commit_id)
        .filter(is_known_type(col("sensor_type"), warehouse.sensors))
        .groupBy(*_POLL_GROUP_KEYS)
        .agg(
            count("*").alias("deliveries"),
            F.sum(record_count).alias("records"),
            F.sum("row_count").alias("rows_written"),
            count_if(col("status") == ACKED).alias("acknowledged"),
        )
    )
    status = (
        when(col("records") == 0, "empty")
        .when(col("rows_written") > 0, "written")
        .otherwise("failed")
    )
    return summary_df.select(
        *_POLL_GROUP_KEYS,
        status.alias("status"),
        "deliveries",
        "records",
        "rows_written",
        "acknowledged",
    )


def _commit(
    validated_df: DataFrame, warehouse: Warehouse, commit_id: str | None, strict: bool
) -> Receipt:
    return _check_receipt(warehouse.commit(validated_df, commit_id), strict)


def _check_receipt(receipt: Receipt, strict: bool) -> Receipt:
    if receipt.failed_tables or (strict and receipt.held):
        raise IngestError(receipt)
    return receipt
