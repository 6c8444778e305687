"""Tests for scheduled replays and the acknowledgement index, using synthetic deliveries."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, md5

from tests.builders import (
    SimulatedCrash,
    at,
    with_crashing_ledger,
    make_delivery,
    make_envelope,
    make_queue_df,
    record,
    settings,
    table,
)
from tests.comparison import assert_same_rows, collect_rows
from wattloom import cli, ingest
from wattloom.ingest import RetrySchedule, Warehouse
from wattloom.ingest.acknowledgements import AcknowledgementIndex
from wattloom.sensors import GAS
from wattloom.sinks import AppendTable, CatalogTable
from wattloom.sources.schemas import QUEUE_MESSAGES

AIR = make_envelope("iaq", record(value=1))
GAS_BODY = make_envelope("gas", record(temp=2))
LIGHT_ENVELOPE = make_envelope("light", record(lux=3))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, tmp_path, QUEUE_MESSAGES)


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that ingests (receipt ID, message ID, body, hour) tuples with only IAQ routed to a table."""
    iaq_warehouse = Warehouse.at(spark, tmp_path, QUEUE_MESSAGES, routes={"iaq": "air"})

    def ingest_all(*rows, commit_id=None):
        deliveries = [
            make_delivery(n, body, message_id=msg_id, received_at=at(hours=hour))
            for n, msg_id, body, hour in rows
        ]
        ingest.ingest_messages(
            make_queue_df(spark, deliveries), iaq_warehouse, commit_id
        )

    return ingest_all


def corrupt_parquet_files(directory):
    for path in directory.rglob("*.parquet"):
        path.write_text("made up to be unreadable")


def test_retries_back_off_until_parked_without_growing_ledger(
    warehouse, load, tmp_path
):
    load((1, "bad", "{", 0), (2, "bad", "[", 1), (3, None, "{", 0), commit_id="first")
    states = []
    for hour in (0, 1, 2, 3, 8):
        schedule = RetrySchedule(
            warehouse.ledger, [timedelta(hours=2), timedelta(hours=4)]
        )
        schedule.replay(warehouse, at(hours=hour))
        states += collect_rows(
            schedule.messages().select("status", "attempts", "next_try_at")
        )
    waiting_states = [
        ("waiting", attempts, at(hours=hour))
        for attempts, hour in [(0, 1), (1, 3), (1, 3), (2, 7)]
    ]
    assert states == [*waiting_states, ("parked", 3, None)]
    assert warehouse.ledger.read().count() == 3
    assert_same_rows(
        schedule.parked_deliveries().select("receipt_id", "body"), [(1, "{"), (2, "[")]
    )

    corrupt_parquet_files(tmp_path / "ledger/commit=first")
    schedule.replay(warehouse, at(days=9))
    assert collect_rows(schedule.messages().select("attempts")) == [(3,)]


def test_replay_writes_only_first_valid_delivery_of_unacknowledged_message(
    warehouse, load
):
    two_record_body = make_envelope("gas", record(), record())
    load(
        (1, "mended", "{", 0),
        (2, "mended", two_record_body, 0),
        (3, "mended", GAS_BODY, 0),
        (4, "old", AIR, 0),
    )
    load((5, "late", "{", 0), (6, "resent", "{", 0))
    schedule = RetrySchedule(warehouse.ledger)
    assert schedule.replay(warehouse, at()).rows_written == {"gas": 2}
    load(
        (7, "old", GAS_BODY, 1),
        (8, "mended", GAS_BODY, 1),
        (9, "late", GAS_BODY, 1),
        (10, "resent", AIR, 1),
    )
    assert schedule.replay(warehouse, at(days=1)).rows_written == {"gas": 1}
    assert_same_rows(
        schedule.messages(),
        [
            ("mended", "recovered", 1, None, 2),
            ("late", "recovered", 2, None, 1),
            ("resent", "delivered", 1, None, 0),
        ],
    )


def test_write_failure_counts_as_attempt_without_storing_body_again(
    spark, warehouse, load
):
    load((1, "m", GAS_BODY, 0))
    failing_warehouse = replace(
        warehouse,
        destinations={"gas": CatalogTable(spark, "no_such_table", GAS.schema)},
    )
    schedule = RetrySchedule(warehouse.ledger)
    assert schedule.replay(failing_warehouse, at()).failed_tables == ("gas",)
    assert warehouse.ledger.read().count() == 1
    assert collect_rows(schedule.messages()) == [("m", "waiting", 1, at(days=1), 0)]


def test_crashed_replay_resumes_with_original_plan(warehouse, load, monkeypatch):
    load((1, "sound", GAS_BODY, 0), (2, "bad", "{", 0))

    def crash(*_):
        raise SimulatedCrash("made up")

    for method_name in ("_with_news", None, "_changes"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            if method_name:
                patch.setattr(RetrySchedule, method_name, crash)
            RetrySchedule(warehouse.ledger).replay(
                warehouse if method_name else with_crashing_ledger(warehouse), at()
            )
    schedule = RetrySchedule(warehouse.ledger)
    schedule.replay(warehouse, at(hours=5))
    assert_same_rows(
        schedule.messages(),
        [("sound", "recovered", 1, None, 1), ("bad", "waiting", 1, at(days=1), 0)],
    )
    assert warehouse.readings().count() == 1


def test_parked_messages_can_be_retried(warehouse, load, tmp_path, capsys):
    def retry(*options):
        assert (
            cli.main(
                [
                    "retry",
                    "--warehouse",
                    str(tmp_path),
                    "--as-of",
                    "2024-03-05",
                    "--waits",
                    *options,
                ]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out)["rows_written"]

    load(
        (1, "new type", LIGHT_ENVELOPE, 0),
        (2, "bad", "{", 0),
        (3, "resent", LIGHT_ENVELOPE, 0),
    )
    assert retry() == {}
    load((4, "resent", AIR, 1), (5, "new type", "{", 1))
    assert retry("--sensor", "light=lux", "--include-parked") == {"light": 1}
    assert_same_rows(
        RetrySchedule(warehouse.ledger)
        .messages()
        .select("message_id", "status", "attempts"),
        [
            ("new type", "recovered", 2),
            ("bad", "parked", 2),
            ("resent", "delivered", 1),
        ],
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a four-day ledger with 20,000 acknowledged deliveries per day and hashed message IDs."""
    schema = "receipt_id long, message_id string, received_at timestamp, commit_id string, status string"
    ledger = AppendTable(spark, tmp_path_factory.mktemp("history"), schema)
    for day in range(4):
        ids_df = spark.range(20_000 * day, 20_000 * (day + 1))
        columns = (
            "id",
            md5(col("id").cast("string")),
            lit(at(days=day)),
            lit(f"day-{day}"),
            lit("acked"),
        )
        ledger.append(ids_df.select(*columns).toDF(*ledger.schema.names), f"day-{day}")
    return ledger


def search(spark, ledger, id_col, lookup_df, **options):
    """Look up ``lookup_df`` in an index with one segment per day and return (hits, files opened, rows read)."""
    index = AcknowledgementIndex(ledger, id_col, ids_per_bucket=3000, **options)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for commit_id in ledger.commit_ids():
            result_df = index.among(lookup_df, [commit_id])
        hits = set(result_df.collect()) & set(lookup_df.select(id_col).collect())
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return len(hits), *(
        scan.metrics().apply(name).value() for name in ("numFiles", "numOutputRows")
    )


def test_point_lookup_opens_one_bucket_per_segment_and_reads_only_matching_bucket(
    spark, history
):
    hits, num_files, num_rows = search(
        spark, history, "message_id", history.read().filter("receipt_id = 77")
    )
    assert (hits, num_files) == (1, 4) and num_rows < 3000


def test_bloom_filters_prune_reads_for_unacknowledged_ids(spark, history):
    unknown_ids_df = spark.range(-50, 0).select(
        md5(col("id").cast("string")).alias("message_id")
    )
    hits, num_files, num_rows = search(spark, history, "message_id", unknown_ids_df)
    assert (hits, num_files) == (0, 32) and num_rows < 6000


@pytest.mark.parametrize(
    "identity, period", [("receipt_id", None), ("message_id", timedelta(hours=23))]
)
def test_bulk_lookup_of_recent_messages_reads_only_recent_segments(
    spark, history, identity, period
):
    lookup_df = history.read().filter("receipt_id >= 75000")
    hits, num_files, num_rows = search(
        spark, history, identity, lookup_df, redelivered_within=period
    )
    assert (hits, num_files) == (5000, 8 if period else 32) and num_rows <= 20_000


def build_hourly_index(spark, directory, num_hours, **options):
    """Build an index by committing ten messages per hour and running a lookup after each commit."""
    schema = "message_id string, received_at timestamp, commit_id string, status string"
    index = AcknowledgementIndex(
        AppendTable(spark, directory, schema),
        "message_id",
        ids_per_bucket=40,
        **options,
    )
    for hour in range(num_hours):
        df = table(
            spark,
            [
                (f"m{hour}.{n}", at(hours=hour), f"hour-{hour}", "acked")
                for n in range(10)
            ],
            schema,
        )
        index.ledger.append(df.coalesce(1), f"hour-{hour}")
        index.among(df, [f"hour-{hour}"])
    return index


def test_segment_compaction_preserves_ids_and_withdrawals(spark, tmp_path):
    index = build_hourly_index(spark, tmp_path, 9)
    all_ids = index.ledger.read().select("message_id").toArrow()
    assert len(index.superseded()) == 7 and len(index.folder.names()) == 9
    for path in index.superseded():
        corrupt_parquet_files(Path(path))
    index.ledger.withdraw("hour-3")
    result_df = index.among(spark.createDataFrame(all_ids), [])
    assert_same_rows(
        result_df,
        [(f"m{hour}.{n}",) for hour in range(9) if hour != 3 for n in range(10)],
    )
    assert len(result_df.inputFiles()) == 3


def test_compaction_keeps_old_ids_out_of_redelivery_window(spark, tmp_path):
    index = build_hourly_index(
        spark, tmp_path, 8, redelivered_within=timedelta(hours=2)
    )
    lookup_df = table(
        spark, [("m6.0", at(hours=8))], "message_id string, received_at timestamp"
    )
    result_df = index.among(lookup_df, [])
    assert (
        collect_rows(result_df) == [("m6.0",)]
        and len(result_df.inputFiles()) == 2
        and not index.superseded()
    )
