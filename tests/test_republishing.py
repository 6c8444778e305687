"""Tests that stored readings round-trip losslessly through republishing and ingestion."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import make_envelope, make_queue_df, record, settings
from tests.comparison import assert_same_rows, collect_rows
from wattloom import cli
from wattloom.ingest import Warehouse, ingest_messages
from wattloom.maintenance.republishing import to_queue_messages, publish_messages
from wattloom.operators.ranks import apply_with_rank
from wattloom.operators.records import to_wide_readings
from wattloom.plans.statements import SQL_DIR, load_statements
from wattloom.sensors import SENSORS
from wattloom.sources.dataset import Dataset
from wattloom.sources.queue import stream_messages
from wattloom.sources.schemas import QUEUE_MESSAGES
from wattloom.streaming.consumer import consume_queue

REPUBLISHED_PARTS_SQL = load_statements(SQL_DIR / "partial")["republished_parts"]


def count_row_reprs(df):
    return Counter(map(repr, collect_rows(df)))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_ingesting_republished_messages_rebuilds_tables(
    spark, data_root, odd_dir, tmp_path, file_format
):
    tables = Dataset(
        spark, odd_dir if file_format == "json" else data_root / "sf0.01"
    ).stored()
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        for _ in range(2):
            landing = publish_messages(
                to_queue_messages(tables, 70),
                str(tmp_path / "landing"),
                file_format,
                "export",
            )
    warehouse = Warehouse.at(spark, tmp_path / "rebuilt", QUEUE_MESSAGES)
    messages_df = stream_messages(spark, landing.name, file_format)
    consume_queue(messages_df, warehouse, f"{tmp_path}/progress").awaitTermination()
    assert count_row_reprs(warehouse.readings()) == count_row_reprs(
        to_wide_readings(tables)
    )

    fields_by_sensor = {sensor.name: set(sensor.fields) for sensor in SENSORS}
    deliveries = landing.read().collect()
    assert (
        len({row.receipt_id for row in deliveries})
        == len({row.message_id for row in deliveries})
        == len(deliveries)
    )
    for row in deliveries:
        body = json.loads(row.body)
        assert (body["sensor_type"], body["building_id"]) == (
            row.sensor_type,
            row.building_id,
        )
        assert len(body["data"]) == row.records
        assert all(
            set(reading) == fields_by_sensor[row.sensor_type]
            for reading in body["data"]
        )


def test_skew_splitting_preserves_messages_and_unsplit_plan_shuffles_once(
    spark, odd_dir
):
    tables = Dataset(spark, odd_dir).stored()
    unsplit_df = to_queue_messages(tables, 37)
    assert (
        unsplit_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(to_queue_messages(tables, 37, rows_per_task=100), unsplit_df)


def test_duplicate_rows_are_ranked_across_multiple_tasks(spark):
    skewed_key = when(col("id") % 900 > 0, "hot")
    skewed_df = spark.range(9000, numPartitions=9).select(
        skewed_key.alias("key"), lit(1).alias("x")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = apply_with_rank(
            skewed_df, ["key"], ["x"], lambda df: df, rows_per_task=1000
        )
    assert_same_rows(
        ranked_df,
        [
            (key, 1, rank)
            for key, size in [("hot", 8990), (None, 10)]
            for rank in range(size)
        ],
    )
    assert sum("ranges" in path for path in ranked_df.inputFiles()) >= 4


def test_cli_copies_warehouse_via_landing_directory(spark, tmp_path):
    source, target = (
        Warehouse.at(spark, tmp_path / name, QUEUE_MESSAGES)
        for name in ("source", "copy")
    )
    special_chars = 'a}"\\\n\x00😀}'
    ingest_messages(
        make_queue_df(
            spark,
            [
                make_envelope(
                    "iaq",
                    record(special_chars, "0001-01-01", special_chars, value=-1e-300),
                )
            ],
        ),
        source,
    )
    assert (
        cli.main(
            ["republish", f"{tmp_path}/landing", "--warehouse", f"{tmp_path}/source"]
        )
        == 0
    )
    target_args = [
        "--warehouse",
        f"{tmp_path}/copy",
        "--checkpoint",
        f"{tmp_path}/progress",
    ]
    assert cli.main(["consume", f"{tmp_path}/landing", *target_args]) == 0
    assert (
        count_row_reprs(target.readings())
        == count_row_reprs(source.readings())
        != Counter()
    )
