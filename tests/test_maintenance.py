import math

import pytest

from tests.builders import (
    at,
    make_delivery,
    make_envelope,
    make_queue_df,
    record,
    stored,
)
from tests.comparison import assert_same_rows, collect_rows
from wattloom.maintenance import merges, rewrites
from wattloom.operators.verdicts import queue_readings
from wattloom.sensors import IAQ, TIME_COL
from wattloom.sinks import AppendTable, DailyTable
from wattloom.sources.inline import create_bulk_feed


def air(spark, *rows):
    return stored(spark, IAQ, (("P", time, {"value": value}) for time, value in rows))


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, tmp_path / "raw", IAQ.schema, TIME_COL)


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path, table
):
    table.replace(
        air(
            spark,
            (at(), 1),
            (at(), 1),
            (at(days=1), math.nan),
            (at(days=2), 3),
            (None, 4),
        )
    )
    deliveries = [
        make_delivery(9, make_envelope("iaq", record(value=7))),
        make_delivery(
            1,
            make_envelope("iaq", record(value=8), record(value=None)),
            sent_at=at(hours=1),
        ),
        make_delivery(
            2,
            make_envelope(
                "iaq",
                record(time=at(days=1), value=math.nan),
                record(time="soon", value=5),
            ),
        ),
    ]
    readings_df = queue_readings(make_queue_df(spark, deliveries), IAQ)
    undated_table = AppendTable(spark, tmp_path / "undated", IAQ.schema)

    assert [
        merges.upsert_readings(readings_df, table, undated_table, "load")
        for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        table.read(),
        air(spark, (at(), None), (at(days=1), math.nan), (at(days=2), 3), (None, 4)),
    )
    assert_same_rows(undated_table.read(), air(spark, (None, 5)))
    assert [path.rpartition("=")[2] for path in table.superseded()] == ["2024-03-04"]


def test_backfill_inserts_only_missing_keys(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "t", IAQ.schema)
    table.append(air(spark, (at(), None)))
    next_day = at(days=1)
    batch = create_bulk_feed(
        spark,
        "iaq",
        [
            record(value=1),
            record(time=next_day, value=2),
            record(time=next_day, value=3),
            record(time="?"),
        ],
    )
    assert [merges.backfill_readings(batch, IAQ, table) for _ in range(2)] == [1, 0]
    assert_same_rows(table.read(), air(spark, (at(), None), (next_day, 2)))


def test_compaction_writes_one_file_per_small_partition_and_is_idempotent(spark, table):
    df = air(
        spark, *((at(hours=hour), 1) for hour in range(48)), (None, 2), (None, 2)
    ).repartition(8)
    assert [rewrites.compact(df, table) for _ in range(2)] == [50, 50]
    assert_same_rows(table.read(), df)
    assert len(table.read().inputFiles()) == 3


def test_compaction_is_not_published_on_row_count_mismatch(spark, table, monkeypatch):
    rewrites.compact(air(spark, (at(), 1)), table)
    original_replace = DailyTable.replace
    monkeypatch.setattr(
        DailyTable,
        "replace",
        lambda self, df, **kwargs: original_replace(self, df.limit(1), **kwargs),
    )
    with pytest.raises(rewrites.RowCountMismatchError):
        rewrites.compact(air(spark, (at(), 2), (at(), 3)), table)
    assert_same_rows(table.read(), air(spark, (at(), 1)))


def test_deduplication_writes_only_original_columns(spark, table):
    counts_df = rewrites.drop_exact_duplicates(
        air(spark, (None, math.nan), (None, math.nan), (None, None), (at(), 1)), table
    )
    assert sorted(collect_rows(counts_df.select("copies"))) == [(1,), (1,), (2,)]
    assert_same_rows(
        table.read(), air(spark, (None, math.nan), (None, None), (at(), 1))
    )


def test_retention_recovers_from_crash_and_merges_late_rows(
    spark, tmp_path, table, monkeypatch
):
    summary_table = DailyTable(
        spark, tmp_path / "summary", rewrites.HOURLY_SUMMARY_SCHEMA, "hour_start"
    )
    cutoff = at(days=1, hours=12)
    retained_rows = [(cutoff, 7), (None, 8)]
    table.replace(
        air(
            spark,
            (at(), 1),
            (at(minutes=59), 2),
            (at(), math.nan),
            (at(days=1), None),
            *retained_rows
        )
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "replace", lambda *_: 1 / 0)
        rewrites.roll_up_old_readings(table, summary_table, cutoff)
    assert table.read().count() == 6
    assert sorted(rewrites.roll_up_old_readings(table, summary_table, cutoff)) == [
        "2024-03-04",
        "2024-03-05",
    ]
    assert rewrites.roll_up_old_readings(table, summary_table, cutoff) == []

    table.replace(air(spark, (at(minutes=5), 6)), ["2024-03-04"])
    rewrites.roll_up_old_readings(table, summary_table, cutoff)
    assert_same_rows(table.read(), air(spark, *retained_rows))
    assert_same_rows(
        summary_table.read(),
        [
            ("B", "P", at(), 4, 3, 1.0, 6.0, 3.0),
            ("B", "P", at(days=1), 1, 0, None, None, None),
        ],
    )
