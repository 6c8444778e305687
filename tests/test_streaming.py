"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from tests.builders import (
    make_arrow_table,
    at,
    with_crashing_ledger,
    make_delivery,
    make_envelope,
    record,
    stored,
)
from tests.builders import table as table_of
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from wattloom.ingest import Warehouse
from wattloom.plans.statements import load_statements
from wattloom.sensors import GAS, GEMS
from wattloom.sinks import DailyTable, DayLog
from wattloom.sources.dataset import Dataset
from wattloom.sources.queue import stream_messages
from wattloom.sources.schemas import QUEUE_MESSAGES
from wattloom.streaming import revision, views
from wattloom.streaming.consumer import consume_queue, consume_queue_once

IAQ_ENVELOPE = make_envelope("iaq", record(value=1))


class LandingDirectory:
    """A streaming source directory in which each file of deliveries is read as one micro-batch."""

    def __init__(self, spark, root):
        self.spark, self.numbers = spark, count()
        self.folder = root / "landing"
        self.checkpoint = str(root / "checkpoint")
        self.folder.mkdir()

    def drop(self, *batches):
        for rows in batches:
            path = self.folder / f"{next(self.numbers)}.parquet"
            pq.write_table(make_arrow_table(rows, QUEUE_MESSAGES), path)
        return path

    def run(self, job, *args):
        messages = stream_messages(self.spark, str(self.folder), files_per_batch=1)
        job(messages, *args, self.checkpoint).awaitTermination()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingDirectory(spark, tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, tmp_path / "warehouse", QUEUE_MESSAGES)


@pytest.fixture(scope="module")
def thirds(odd_dir):
    """Split the edge-case queue messages into three batches that are not in time order."""
    rows = pq.read_table(odd_dir / "queue_messages.parquet").to_pylist()
    return rows[:300], rows[300:640], rows[640:]


def test_new_checkpoint_is_not_treated_as_retry(landing, warehouse):
    landing.drop([make_delivery(1, IAQ_ENVELOPE)])
    landing.run(consume_queue, warehouse)
    landing.checkpoint += "-new"
    landing.run(consume_queue, warehouse)
    assert warehouse.readings().count() == 2


def test_reads_file_with_old_modification_time(landing, warehouse):
    landing.drop([make_delivery(1, IAQ_ENVELOPE)])
    landing.run(consume_queue, warehouse)
    os.utime(landing.drop([make_delivery(2, IAQ_ENVELOPE)]), (1e9, 1e9))
    landing.run(consume_queue, warehouse)
    assert warehouse.readings().count() == 2


def test_stream_stays_active_with_processing_time_trigger(spark, landing, warehouse):
    query = consume_queue(
        stream_messages(spark, str(landing.folder)),
        warehouse,
        landing.checkpoint,
        every="100 milliseconds",
    )
    try:
        pq.write_table(
            make_arrow_table(
                [make_delivery(1, "{"), make_delivery(2, IAQ_ENVELOPE)], QUEUE_MESSAGES
            ),
            landing.folder / "_partial",
        )
        (landing.folder / "_partial").rename(landing.folder / "whole.parquet")
        query.processAllAvailable()
        assert query.isActive and warehouse.readings().count() == 1
    finally:
        query.stop()


def test_deduplicates_redeliveries_across_batches_and_crashes(landing, warehouse):
    other_body = make_envelope("iaq", record(value=2), record(value=2))
    landing.drop([make_delivery(n, IAQ_ENVELOPE, message_id="a") for n in range(100)])
    landing.run(consume_queue_once, warehouse)
    landing.drop(
        [
            make_delivery(100, IAQ_ENVELOPE, message_id="a"),
            make_delivery(101, IAQ_ENVELOPE, message_id="b"),
            make_delivery(102, other_body, message_id="a"),
        ]
    )
    with pytest.raises(StreamingQueryException):
        landing.run(consume_queue_once, with_crashing_ledger(warehouse))
    landing.drop([make_delivery(103, other_body, message_id="a")])
    landing.run(consume_queue_once, warehouse)
    assert sorted(collect_rows(warehouse.readings().select("value"))) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


VIEWS = {
    "stream_hourly_iaq": (views.hourly_iaq_table, views.keep_hourly_iaq),
    "stream_daily_energy": (views.daily_energy_table, views.keep_daily_energy),
    "stream_iaq_alerts": (views.iaq_alerts_table, views.keep_iaq_alerts),
    "stream_building_sessions": (
        views.building_sessions_table,
        views.keep_building_sessions,
    ),
    "stream_ingest_health": (views.ingest_health_table, views.keep_ingest_health),
}


@pytest.mark.parametrize("name", VIEWS)
def test_views_match_sql_after_late_data_and_crash(
    spark, tmp_path, landing, odd_dir, thirds, name, monkeypatch
):
    open_table, maintain_view = VIEWS[name]
    table = open_table(spark, tmp_path / "table")
    publish = DailyTable.replace

    def publish_and_crash(*args, **kwargs):
        publish(*args, **kwargs)
        raise RuntimeError("crash after publishing")

    landing.drop(thirds[0])
    landing.run(maintain_view, table)
    landing.drop(thirds[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="after publishing"
    ):
        patch.setattr(DailyTable, "replace", publish_and_crash)
        landing.run(maintain_view, table)
    landing.drop([], thirds[2])
    landing.run(maintain_view, table)
    assert_matches_sql(
        table.read().drop("first_at", "previous_at", "next_at"),
        load_statements()[name],
        odd_dir,
    )


def test_late_sample_retracts_alert_without_rewriting_earlier_partitions(
    spark, tmp_path, landing
):
    def make_iaq_batch(receipt_id, **values_by_hour):
        return [
            make_delivery(
                receipt_id,
                make_envelope(
                    "iaq",
                    *(
                        record(time=at(hours=int(key[1:])), value=v)
                        for key, v in values_by_hour.items()
                    ),
                ),
            )
        ]

    table = views.iaq_alerts_table(spark, tmp_path / "table")
    landing.drop(
        make_iaq_batch(1, h0=1200, h1=700, h24=1100, h26=700, h47=900, h49=1300)
    )
    landing.run(views.keep_iaq_alerts, table)
    landing.drop(make_iaq_batch(2, h26=900))
    landing.run(views.keep_iaq_alerts, table)
    assert_same_rows(
        table.read(),
        [
            ("B", "P", at(), at(hours=1), 1, 1200.0),
            ("B", "P", at(hours=24), None, 4, 1300.0),
        ],
    )
    assert [path.rpartition("=")[2] for path in table.superseded()] == [
        "2024-03-05",
        "2024-03-06",
    ]


def test_latest_readings_upserts_whole_rows_and_ignores_older_ones(
    spark, tmp_path, landing
):
    table = views.latest_readings_table(spark, tmp_path / "table")
    landing.drop(
        [
            make_delivery(
                5,
                make_envelope(
                    "gas",
                    record(temp=1, pressure=1),
                    record(temp=2),
                    record("Q", "never", temp=9),
                ),
            )
        ]
    )
    landing.run(views.keep_latest_readings, table)
    landing.drop(
        [
            make_delivery(6, make_envelope("gas", record(time=at(hours=-1), temp=3))),
            make_delivery(4, make_envelope("gas", record(temp=4))),
        ]
    )
    landing.run(views.keep_latest_readings, table)
    latest = table.read().select(
        "measurement_point_id", "temp", "pressure", "receipt_id"
    )
    assert collect_rows(latest) == [("P", 2.0, None, 5)]


def test_latest_readings_defers_compaction_until_changes_exceed_table_size(
    spark, tmp_path, landing
):
    def run_batch(hour, num_points):
        records = (
            record(f"P{n}", at(hours=hour), temp=hour) for n in range(num_points)
        )
        landing.drop([make_delivery(hour, make_envelope("gas", *records))])
        landing.run(views.keep_latest_readings, table)
        return set(table.read().inputFiles()), sorted(
            collect_rows(table.read().groupBy("temp").count())
        )

    table = views.latest_readings_table(spark, tmp_path / "table")
    (files_before, _), (files_after, counts) = run_batch(1, 5000), run_batch(2, 100)
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 100
        and not table.superseded()
    )
    assert counts == [(1, 4900), (2, 100)]
    run_batch(0, 5001)
    assert (
        run_batch(3, 1)[1] == [(0, 1), (1, 4900), (2, 99), (3, 1)]
        and len(table.superseded()) == 3
    )


def test_long_lookback_for_one_series_does_not_load_history_of_others(spark, tmp_path):
    readings = stored(
        spark,
        GAS,
        [
            ("P", at(days=-day), {"building_id": name})
            for name in "ABC"
            for day in range(50)
        ],
    )
    log = DayLog(spark, tmp_path, GAS.schema, "recorded_at")
    log.append(readings, "history")
    scope = table_of(
        spark,
        [("A", at(days=-9000)), ("B", at(days=-1))],
        "building_id string, since timestamp",
    )
    time_ranges = scope.withColumns(
        {"_read_from": unix_micros("since"), "_until": unix_micros(lit(at()))}
    )
    pruned = revision._prune_day_partitions(log, time_ranges, "building_id")
    assert_same_rows(
        pruned.groupBy("building_id").count(), [("A", 50), ("B", 2), ("C", 2)]
    )


@pytest.mark.parametrize("job", ["hourly", "once"])
def test_deduplication_reads_only_matching_day_partitions(
    spark, tmp_path, landing, warehouse, job, monkeypatch
):
    def make_iaq_delivery(receipt_id, day, message_id):
        return make_delivery(
            receipt_id,
            make_envelope("iaq", record(time=at(days=day), value=1)),
            message_id=message_id,
        )

    partitions_read = set()
    read_matching = DayLog.read_matching

    def spy_read_matching(self, df):
        matched = read_matching(self, df)
        partitions_read.update(path.split("/")[-3] for path in matched.inputFiles())
        return matched

    table = views.hourly_iaq_table(spark, tmp_path / "table")
    run_args = (
        (views.keep_hourly_iaq, table)
        if job == "hourly"
        else (consume_queue_once, warehouse)
    )
    landing.drop([make_iaq_delivery(day, day, f"m{day}") for day in range(3)])
    landing.run(*run_args)
    landing.drop([make_iaq_delivery(9, 1, "m1")])
    monkeypatch.setattr(DayLog, "read_matching", spy_read_matching)
    landing.run(*run_args)

    assert (
        partitions_read == {f"epoch_day={at(days=1).timestamp() // 86400:.0f}"}
        and not (tmp_path / "checkpoint/state").exists()
    )
    assert (
        table.read().agg(F.sum("readings")).first()[0]
        if job == "hourly"
        else warehouse.readings().count()
    ) == 3


def test_range_alerts_match_sql_across_batches(
    spark, tmp_path, landing, odd_dir, thirds
):
    history = (
        Dataset(spark, odd_dir)
        .readings(GEMS)
        .filter("total_w BETWEEN 0 AND 3 AND building_id = 'B1'")
    )
    table = views.range_alerts_table(spark, tmp_path / "table")
    landing.drop(*thirds)
    landing.run(views.flag_out_of_range, history, table)

    conn = connect_duckdb(odd_dir)
    conn.register("narrow_history", history.toArrow())
    statement = load_statements()["stream_range_alerts"].replace(
        "FROM gems_readings", "FROM narrow_history"
    )
    expected = conn.sql(statement).to_arrow_table()
    assert set(expected["alert"].to_pylist()) == {"below", "above", "no_history"}
    assert_same_rows(table.read(), collect_rows(expected))
