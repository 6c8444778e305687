"""Test that commits split a large input partition across multiple tasks. All messages are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import odd_dataset
from tests.builders import make_delivery, make_envelope, record, settings
from wattloom.ingest import Warehouse
from wattloom.ingest.batch import ingest_first_valid
from wattloom.sinks import AppendTable
from wattloom.sources.dataset import Dataset
from wattloom.sources.schemas import QUEUE_MESSAGES
from wattloom.streaming.consumer import consume_queue, consume_queue_once
from wattloom.streaming.outages import CircuitBreaker

NUM_MESSAGES = 1500
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "32k",
    "parquet.block.size": "16384",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the queue messages as a single Parquet row group, which a scan cannot split."""
    rng = random.Random(3)
    deliveries = [
        make_delivery(receipt_id, make_envelope("iaq", record(value=rng.random())))
        for receipt_id in range(NUM_MESSAGES)
    ]
    tables = {"queue_messages": deliveries, "sensor_routes": [("iaq", "air")]}
    return str(odd_dataset.write(tmp_path_factory.mktemp("unsplit"), tables))


@pytest.fixture
def largest_tasks(spark, monkeypatch):
    """Record the maximum number of rows read by a single task in each non-empty commit."""
    max_task_sizes = []
    original_commit = Warehouse.commit_snapshot

    def spy_commit(warehouse, verdicts, commit_id=None):
        if partition_counts := verdicts.groupBy(spark_partition_id()).count().collect():
            max_task_sizes.append(max(row_count for _, row_count in partition_counts))
        return original_commit(warehouse, verdicts, commit_id)

    monkeypatch.setattr(Warehouse, "commit_snapshot", spy_commit)
    with settings(spark, SMALL_SPLIT_CONF):
        yield max_task_sizes


def test_backfill_after_outage_uses_small_tasks(
    spark, tmp_path, data_dir, largest_tasks, monkeypatch
):
    def failing_append(rows, commit_id=None):
        raise OSError("made-up outage")

    warehouse = Warehouse.at(spark, tmp_path, QUEUE_MESSAGES)
    stream = Dataset(spark, data_dir).queue_stream()
    with monkeypatch.context() as outage:
        outage.setattr(warehouse.destinations["iaq"], "append", failing_append)
        consume_queue(
            stream, warehouse, f"{tmp_path}/down", breaker=CircuitBreaker()
        ).awaitTermination()
    consume_queue(
        stream, warehouse, f"{tmp_path}/up", breaker=CircuitBreaker()
    ).awaitTermination()
    assert warehouse.readings().count() == 2 * NUM_MESSAGES
    assert max(largest_tasks) < NUM_MESSAGES / 2


def test_sink_failure_holds_messages_intact_using_small_tasks(
    spark, tmp_path, data_dir, largest_tasks
):
    AppendTable(spark, f"{tmp_path}/iaq", "id long").append(spark.range(1))
    warehouse = Warehouse.at(spark, tmp_path, QUEUE_MESSAGES)
    dataset = Dataset(spark, data_dir)
    consume_queue(
        dataset.queue_stream(), warehouse, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    held_messages = (
        warehouse.ledger.read()
        .filter(col("reason") == "sink_analysis")
        .select(QUEUE_MESSAGES.names)
    )
    assert sorted(held_messages.collect()) == sorted(dataset.deliveries().collect())
    assert max(largest_tasks) < NUM_MESSAGES / 2


@pytest.mark.parametrize("consume", [consume_queue, consume_queue_once])
def test_streaming_commit_uses_small_tasks(
    spark, tmp_path, data_dir, largest_tasks, consume
):
    warehouse = Warehouse.at(spark, tmp_path, QUEUE_MESSAGES)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        consume(
            Dataset(spark, data_dir).queue_stream(), warehouse, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert warehouse.readings().count() == NUM_MESSAGES
    assert max(largest_tasks) < NUM_MESSAGES / 2


def test_ingest_first_valid_uses_small_tasks(spark, tmp_path, data_dir, largest_tasks):
    warehouse = Warehouse.at(spark, tmp_path, QUEUE_MESSAGES)
    assert ingest_first_valid(
        Dataset(spark, data_dir).queue_messages(), warehouse
    ).rows_written == {"iaq": NUM_MESSAGES}
    assert max(largest_tasks) < NUM_MESSAGES / 2
