"""Jobs that ingest the four feeds into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from wattloom import ingest
from wattloom.ingest import Warehouse
from wattloom.operators.envelopes import might_have_tag
from wattloom.operators.verdicts import validate_queue_messages
from wattloom.sensors import BUILDING_COL, GEMS, SENSORS, SensorType
from wattloom.session import new_scratch_path
from wattloom.sinks import AppendTable
from wattloom.sources import schemas
from wattloom.sources.dataset import Dataset
from wattloom.streaming.consumer import consume_queue

WATER = SensorType(
    "water", ("volume", "flow_rate"), counters=("volume",), signal="flow_rate"
)


def queue_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the queue as a stream into five new tables, and return their rows."""
    root = new_scratch_path(spark, "queue")
    warehouse = Warehouse.at(spark, root, schemas.QUEUE_MESSAGES)
    consume_queue(
        Dataset(spark, data_dir).queue_stream(), warehouse, f"{root}/checkpoint"
    ).awaitTermination()
    return warehouse.readings()


def queue_ingest_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages atomically per poll and sensor type, and return the outcome of each group."""
    warehouse = Warehouse.at(
        spark, new_scratch_path(spark, "polls"), schemas.QUEUE_MESSAGES
    )
    ingest.ingest_polls(Dataset(spark, data_dir).queue_messages(), warehouse)
    return ingest.poll_outcomes(warehouse)


def queue_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue, and return each delivery's ledger status (acknowledged or held) and reason."""
    warehouse = Warehouse.at(
        spark, new_scratch_path(spark, "outcomes"), schemas.QUEUE_MESSAGES
    )
    ingest.ingest_messages(Dataset(spark, data_dir).queue_messages(), warehouse)
    return warehouse.ledger.read().select(
        "receipt_id", "message_id", "status", "reason", "row_count", "body"
    )


def written_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue using the configured routes, and reconcile each sensor type's ledger row counts with its table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(
        spark,
        new_scratch_path(spark, "counts"),
        schemas.QUEUE_MESSAGES,
        routes=dataset.routes(),
    )
    ingest.ingest_messages(dataset.queue_messages(), warehouse)
    return warehouse.balance()


def replay_held_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest using the configured routes, then route every sensor type and replay twice; return row counts per step."""
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "replay")
    configured_warehouse = Warehouse.at(
        spark, root, schemas.QUEUE_MESSAGES, routes=dataset.routes()
    )
    first_pass = ingest.ingest_messages(dataset.queue_messages(), configured_warehouse)
    fully_routed_warehouse = Warehouse.at(spark, root, schemas.QUEUE_MESSAGES)
    replay = ingest.replay_held(fully_routed_warehouse)
    ingest.replay_held(fully_routed_warehouse)

    commit_ids_by_step = {
        "first_pass_rows": first_pass.commit_id,
        "replay_rows": replay.commit_id,
        "final_rows": None,
    }
    step_dfs = [
        fully_routed_warehouse.readings(commit_id).select(
            "sensor_type", BUILDING_COL, lit(step).alias("step")
        )
        for step, commit_id in commit_ids_by_step.items()
    ]
    counts = (count_if(col("step") == step).alias(step) for step in commit_ids_by_step)
    return (
        step_dfs[0]
        .union(step_dfs[1])
        .union(step_dfs[2])
        .groupBy("sensor_type", BUILDING_COL)
        .agg(*counts)
    )


def onboard_sensor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold water meter messages as an unknown type, then register the type, replay them and return the new table."""
    root = new_scratch_path(spark, "onboarding")
    is_water = col("sensor_type") == WATER.name
    candidates = (
        Dataset(spark, data_dir)
        .queue_messages()
        .filter(might_have_tag(col("body"), WATER))
    )
    Warehouse.at(spark, root, schemas.QUEUE_MESSAGES).commit(
        validate_queue_messages(candidates).filter(is_water)
    )
    extended_warehouse = Warehouse.at(
        spark, root, schemas.QUEUE_MESSAGES, sensors=(*SENSORS, WATER)
    )
    ingest.replay_held(extended_warehouse, ingest.QUEUE.row_by_row())
    return extended_warehouse.destinations[WATER.name].read()


def append_gems_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the queue's electricity readings to a copy of the stored table, and return the whole table."""
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "append")
    AppendTable(spark, f"{root}/{GEMS.name}", GEMS.schema).append(
        dataset.readings(GEMS), "stored"
    )
    warehouse = Warehouse.at(spark, root, schemas.QUEUE_MESSAGES, sensors=[GEMS])
    ingest.ingest_messages(
        dataset.queue_messages().filter(might_have_tag(col("body"), GEMS)), warehouse
    )
    return warehouse.destinations[GEMS.name].read()


def direct_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON text envelopes into five new tables, and return their rows."""
    warehouse = Warehouse.at(
        spark, new_scratch_path(spark, "direct"), schemas.DIRECT_ENVELOPES
    )
    ingest.ingest_envelopes(Dataset(spark, data_dir).direct_envelopes(), warehouse)
    return warehouse.readings()


def direct_ingest_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest envelopes already decoded as structs into five new tables, and return their rows."""
    warehouse = Warehouse.at(
        spark, new_scratch_path(spark, "decoded"), schemas.DECODED_ENVELOPES
    )
    ingest.ingest_decoded(Dataset(spark, data_dir).decoded_envelopes(), warehouse)
    return warehouse.readings()


def bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches of raw records into five new tables, and return their rows."""
    warehouse = Warehouse.at(
        spark, new_scratch_path(spark, "bulk"), schemas.BULK_BATCHES
    )
    ingest.ingest_batches(Dataset(spark, data_dir).bulk_batches(), warehouse)
    return warehouse.readings()


def bulk_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches using the configured routes, and report whether each was skipped, rejected or written."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(
        spark,
        new_scratch_path(spark, "bulk"),
        schemas.BULK_BATCHES,
        routes=dataset.routes(),
    )
    ingest.ingest_batches(dataset.bulk_batches(), warehouse)
    status = when(col("record_count") == 0, "skipped").otherwise(
        coalesce("reason", lit("written"))
    )
    return warehouse.ledger.read().select(
        "batch_id", "sensor_type", status.alias("status"), "table_name", "row_count"
    )
