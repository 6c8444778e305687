"""Tests that a commit does not rescan the same rows at each step, using synthetic messages."""

import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace

import pytest

from tests.builders import (
    SimulatedCrash,
    make_delivery,
    make_envelope,
    make_queue_df,
    record,
    settings,
    stored,
)
from tests.comparison import assert_same_rows
from wattloom import ingest
from wattloom.ingest import FEEDS, Warehouse
from wattloom.sensors import IAQ, SENSORS
from wattloom.session import written
from wattloom.sinks import CatalogTable
from wattloom.sources.queue import stream_messages
from wattloom.sources.schemas import QUEUE_MESSAGES
from wattloom.streaming.consumer import consume_queue_once
from wattloom.streaming.outages import CircuitBreaker

AIR = make_envelope("iaq", record(value=1))
BAD_AIR = make_envelope("iaq", record(value="1"))
ONE_ENVELOPE_PER_SENSOR = [make_envelope(sensor.name, record()) for sensor in SENSORS]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, tmp_path / "warehouse", QUEUE_MESSAGES)


@pytest.fixture
def consume(spark, tmp_path, warehouse):
    """Return a function that lands deliveries as one batch and runs a deduplicating stream over them."""

    def run(deliveries, **options):
        make_queue_df(spark, deliveries).coalesce(1).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        messages_df = stream_messages(spark, f"{tmp_path}/landing")
        consume_queue_once(
            messages_df, warehouse, f"{tmp_path}/checkpoint", **options
        ).awaitTermination()

    return run


@pytest.fixture
def air_table(spark, tmp_path):
    """Return the name of a catalog table with no commit journal, whose rows have duplicate or null commit IDs."""
    database = f"db_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/catalog'")
    df = stored(spark, IAQ, [("P", None, {})]).selectExpr(
        "*", "explode(array('old', 'old', NULL)) AS commit_id"
    )
    df.write.saveAsTable(f"{database}.air")
    return f"{database}.air"


@contextmanager
def measured(spark):
    """Yield a counter populated on exit with the block's ``jobs``, input ``rows`` and execution ``memory``."""
    metrics = Counter()
    tag = uuid.uuid4().hex
    sc = spark.sparkContext._jsc.sc()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = [
        spark.sparkContext.statusTracker().getJobInfo(job_id)
        for job_id in sc.statusTracker().getJobIdsForTag(tag)
    ]
    metrics.update(jobs=len(jobs))
    for stage in map(
        sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(rows=stage.inputRecords(), memory=stage.peakExecutionMemory())


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_failed_polls_are_read_once(spark, warehouse, broadcast_bytes):
    num_failed = 500
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ), measured(spark) as metrics:
        receipt = ingest.ingest_polls(
            make_queue_df(spark, ONE_ENVELOPE_PER_SENSOR + [BAD_AIR] * num_failed),
            warehouse,
        )
    assert (receipt.rows_written, receipt.held) == (
        {sensor.name: 1 for sensor in SENSORS},
        {"bad_record": num_failed},
    )
    assert num_failed <= metrics["rows"] < 2 * num_failed


def test_polls_with_null_keys_duplicate_ids_or_many_deliveries(spark, warehouse):
    deliveries = [
        *(make_delivery(1, body, poll_id=None) for body in (AIR, BAD_AIR)),
        *(
            make_delivery(None, body, poll_id=2)
            for body in (AIR, AIR, BAD_AIR, BAD_AIR)
        ),
        *(make_delivery(1, body, poll_id=3) for body in (AIR, AIR, None, "")),
        *(
            make_delivery(receipt_id, AIR if receipt_id else BAD_AIR, poll_id=4)
            for receipt_id in range(200)
        ),
    ]
    assert ingest.ingest_polls(
        make_queue_df(spark, deliveries), warehouse
    ).rows_written == {"iaq": 3}
    assert ingest.ingest_polls(make_queue_df(spark, []), warehouse).rows_written == {}
    assert_same_rows(
        warehouse.ledger.read().groupBy("poll_id", "reason").count(),
        [
            (None, None, 1),
            (None, "bad_record", 1),
            (2, "group_failed", 2),
            (2, "bad_record", 2),
            (3, None, 2),
            (3, "not_text", 1),
            (3, "malformed_json", 1),
            (4, "group_failed", 199),
            (4, "bad_record", 1),
        ],
    )


def test_each_streaming_append_scans_only_its_sensor_type(spark, warehouse, consume):
    bodies = ONE_ENVELOPE_PER_SENSOR * 200
    with measured(spark) as metrics:
        consume(bodies)
    assert warehouse.readings().count() == len(bodies)
    assert len(bodies) < metrics["rows"] < 6 * len(bodies)


def test_partitioned_write_does_not_sort(spark):
    max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(600, numPartitions=2).selectExpr("id", "id % 6 AS part")
    with measured(spark) as metrics, written(
        df, "numbers", "part", 6
    ) as partitioned_df:
        assert sorted(
            row.id for row in partitioned_df.filter("part = 5").collect()
        ) == list(range(5, 600, 6))
    assert (metrics["rows"], metrics["memory"]) == (600 + 100, 0)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == max_writers


def test_stream_records_null_empty_and_unknown_messages_once(warehouse, consume):
    bodies = [
        AIR,
        BAD_AIR,
        None,
        "",
        make_envelope("gas"),
        make_envelope(None),
        make_envelope("IAQ", record()),
        make_envelope("a/b=", 1),
    ]
    deliveries = [make_delivery(None, body, message_id=None) for body in bodies]
    for batch in (deliveries * 2, [], deliveries):
        consume(batch)
    assert_same_rows(
        warehouse.ledger.read().select("sensor_type", "reason", "row_count", "body"),
        [
            ("iaq", None, 1, None),
            ("iaq", "bad_record", 0, BAD_AIR),
            (None, "not_text", 0, None),
            (None, "malformed_json", 0, ""),
            ("gas", None, 0, None),
            (None, "missing_field", 0, bodies[5]),
            ("IAQ", "unknown_type", 0, bodies[6]),
            ("a/b=", "unknown_type", 0, bodies[7]),
        ],
    )
    assert warehouse.readings().count() == 1


def test_table_is_backfilled_after_outage_alongside_partitioned_batch(
    warehouse, consume, monkeypatch
):
    def fail_append(rows, commit_id=None):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse.destinations["iaq"], "append", fail_append)
        consume([make_delivery(1, AIR)], breaker=CircuitBreaker())
    consume(
        [
            make_delivery(1, AIR),
            make_delivery(2, AIR),
            make_delivery(3, make_envelope("gas", record())),
        ],
        breaker=CircuitBreaker(),
    )
    assert_same_rows(
        warehouse.readings().groupBy("sensor_type").count(), [("iaq", 2), ("gas", 1)]
    )


def test_catalog_ingest_journals_all_feeds_at_once_and_resumes_after_crash(
    spark, air_table, monkeypatch
):
    def crash(*args):
        raise SimulatedCrash("between two feeds")

    feeds = {
        "queue": make_queue_df(spark, [AIR, AIR]),
        "relayed": make_queue_df(spark, [AIR, None]),
        "landed": make_queue_df(spark, []),
    }
    ingest_args = (spark, feeds, {"iaq": air_table}, f"{air_table}_ledger", "a")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setitem(FEEDS, "relayed", replace(FEEDS["relayed"], ingest=crash))
        ingest.ingest_into_catalog(*ingest_args)
    journal_files = set(spark.table(f"{air_table}_commits").inputFiles())

    receipts = ingest.ingest_into_catalog(*ingest_args)
    assert [receipt.rows_written for receipt in receipts.values()] == [
        {},
        {"iaq": 1},
        {},
    ]
    assert_same_rows(
        spark.table(air_table).groupBy("commit_id").count(),
        [(None, 1), ("old", 2), ("a-queue", 2), ("a-relayed", 1)],
    )
    assert set(spark.table(f"{air_table}_commits").inputFiles()) == journal_files


def test_planned_append_runs_one_job_and_is_idempotent(spark, air_table):
    table = CatalogTable(spark, air_table, IAQ.schema, planned=["a", "b", "b", "old"])
    df = stored(spark, IAQ, [("P", None, {})])
    assert table.append(df, "a") == 1 and not table.has_commit("b")
    with measured(spark) as metrics:
        assert table.append(df, "b") == 1
    assert metrics["jobs"] == 1
    assert [
        table.append(df, commit_id) for commit_id in ("a", "b", "old", "c", "c")
    ] == [0, 0, 0, 1, 0]
