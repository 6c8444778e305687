"""Tests that reports on stored readings scale their shuffle partitions with row count, using synthetic data."""

import re

import pytest
from pyspark.sql.functions import col, count_if

from tests.builders import at, stored
from wattloom.analytics import demand
from wattloom.audit import points
from wattloom.audit.tables import find_conflicting_readings
from wattloom.functions.times import DAY
from wattloom.operators import skew
from wattloom.sensors import IAQ

POINTS, SAMPLES = 200, 12


@pytest.fixture
def tables(spark, monkeypatch):
    """Build half-hourly readings spanning midnight, with a constant value and one lower, conflicting row per point."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", SAMPLES + 1)
    timestamps = [at(hours=21, minutes=30 * step) for step in range(SAMPLES)]
    rows = [
        (f"P{n}", timestamp, {"value": float(n)})
        for n in range(1, POINTS + 1)
        for timestamp in timestamps
    ]
    rows += [(f"P{n}", timestamps[0], {"value": -1.0}) for n in range(1, POINTS + 1)]
    return {IAQ: stored(spark, IAQ, rows)}


def get_shuffle_partition_counts(df, capsys):
    """Return the partition count of each hash-partitioned shuffle in the plan, from the scan upwards."""
    df.explain()
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*, (\d+)\), ", capsys.readouterr().out
        )
    ][::-1]


def test_conflict_detection_uses_bounded_partitions(tables, capsys):
    conflicts_df = find_conflicting_readings(tables)
    assert POINTS in get_shuffle_partition_counts(conflicts_df, capsys)
    counts = conflicts_df.groupBy("row_count", "versions", "measures").count().collect()
    assert list(map(tuple, counts)) == [(2, 2, "value", POINTS)]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    is_match = col("id") % 10 == 0
    filtered_df = skew.bloom_prefilter(df, df.filter(is_match), ["id"])
    true_positives, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert true_positives == 20_000 and false_positives < 100


def test_stuck_runs_shuffle_samples_once_into_bounded_partitions(tables, capsys):
    runs_df = points.find_stuck_runs(tables)
    assert get_shuffle_partition_counts(runs_df, capsys)[:-1] == [POINTS]
    assert sorted(map(tuple, runs_df.select("value", "samples").collect())) == [
        (n + 1, SAMPLES) for n in range(POINTS)
    ]


def test_hourly_snapshot_shuffles_samples_once_into_bounded_partitions(tables, capsys):
    assert get_shuffle_partition_counts(demand.build_hourly_snapshot(tables), capsys)[
        :-1
    ] == [POINTS]


@pytest.mark.parametrize("slice_length", [DAY, DAY >> 5, DAY >> 13])
def test_hourly_snapshot_is_independent_of_slice_length(
    tables, monkeypatch, slice_length
):
    monkeypatch.setattr(demand, "slice_for", lambda *readings: slice_length)
    hourly_rows = (
        demand.build_hourly_snapshot(tables).select("iaq_max", "points").collect()
    )
    assert list(map(tuple, hourly_rows)) == [(POINTS, POINTS)] * (SAMPLES // 2)
