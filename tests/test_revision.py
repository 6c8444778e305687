"""Tests that incremental episode tables match a full recompute after each batch with little I/O, on synthetic facts."""

import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import SimulatedCrash, at, table
from tests.comparison import assert_same_rows, collect_rows
from wattloom.folders import Folder
from wattloom.functions.times import HOUR
from wattloom.sinks import AppendTable, DayLog
from wattloom.streaming import views
from wattloom.streaming.revision import IncrementalEpisodeUpdater

RESET = datetime(2000, 1, 1, tzinfo=UTC)
READING_SCHEMA = (
    "building_id string, measurement_point_id string, recorded_at timestamp"
)
VIEW_CASES = {
    "energy": (
        views.energy_days,
        views.daily_energy_table,
        f"{READING_SCHEMA}, kwh_sum double",
    ),
    "alerts": (
        views.air_alerts,
        views.iaq_alerts_table,
        f"{READING_SCHEMA}, value double",
    ),
    "sessions": (
        lambda: views.building_session_spec(12 * HOUR),
        views.building_sessions_table,
        "building_id string, sensor_type string, recorded_at timestamp, message_id double",
    ),
}


class IncrementalViewHarness:
    """Test harness that updates one kind of incremental view from (building, time, value) facts."""

    def __init__(self, spark, root, kind):
        make_spec, open_table, self.schema = VIEW_CASES[kind]
        self.spark = spark
        self.episodes = make_spec()
        self.table = open_table(spark, root / "table")
        self.facts = []
        self.reviser = IncrementalEpisodeUpdater(
            self.episodes, self.table, root / "memory", self.schema
        )

    def take_in(self, facts):
        self.facts += facts
        self.reviser.take_in(self.frame(facts), f"after-{len(self.facts)}")

    def frame(self, facts):
        return table(
            self.spark,
            [(building_id, "P", time, value) for building_id, time, value in facts],
            self.schema,
        )

    def assert_is_up_to_date(self):
        expected_df = self.episodes.derive(self.frame(self.facts)).select(
            self.table.schema.names
        )
        assert_same_rows(self.table.read(), collect_rows(expected_df))


@pytest.fixture(params=VIEW_CASES)
def follower(request, spark, tmp_path):
    return IncrementalViewHarness(spark, tmp_path, request.param)


def day_number(time):
    return int(time.timestamp()) // 86400


def run_with_unreadable_files(paths, action):
    """Corrupt the files at ``paths``, run ``action``, then restore them."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path in contents:
        path.write_text("made up to be unreadable")
    action()
    for path, content in contents.items():
        path.write_bytes(content)


def test_out_of_order_facts_match_batch_result(follower):
    rng = random.Random(3)

    def make_random_fact(building):
        return (
            f"B{building}",
            at(hours=6 * rng.randrange(48)),
            float(rng.choice([500, 700, 900, 1100, 1300])),
        )

    for max_facts in (40, 4, 3):
        follower.take_in(
            [
                make_random_fact(building)
                for building in range(400)
                for _ in range(rng.randrange(max_facts + 1))
            ]
        )
        follower.assert_is_up_to_date()


def test_clock_reset_does_not_read_or_rewrite_intervening_partitions(
    follower, tmp_path
):
    def make_daily_facts(day):
        return [
            (f"B{n}", at(days=day, hours=hour), 1200.0 - 500 * hour)
            for n in range(20)
            for hour in range(2)
        ]

    def list_files(pattern, partitions):
        return [
            path
            for partition in partitions
            for path in tmp_path.glob(pattern.format(partition))
        ]

    follower.take_in([fact for day in range(20) for fact in make_daily_facts(day)])
    follower.take_in(make_daily_facts(20))
    intervening_days = [at(days=day) for day in range(2, 19)]
    fact_files = list_files(
        "memory/facts/epoch_day={}/*/*.parquet", map(day_number, intervening_days)
    )
    result_files = list_files(
        "table/*/utc_day={}/*.parquet", (time.date() for time in intervening_days)
    )
    episode_files = list_files(
        "memory/episodes/*/last_day={}/*.parquet", map(day_number, intervening_days)
    )
    assert (
        len(fact_files)
        == len(result_files)
        == len(episode_files)
        == len(intervening_days)
    )

    run_with_unreadable_files(
        fact_files + result_files + episode_files,
        lambda: follower.take_in(make_daily_facts(21)),
    )
    run_with_unreadable_files(
        fact_files + result_files,
        lambda: follower.take_in([*make_daily_facts(22), ("B7", RESET, 1100.0)]),
    )
    follower.assert_is_up_to_date()
    assert len(list(max(tmp_path.glob("table/version=*")).glob("utc_day=*"))) <= 4


def test_below_threshold_and_duplicate_readings_do_not_update_alerts(spark, tmp_path):
    harness = IncrementalViewHarness(spark, tmp_path, "alerts")
    harness.take_in([("calm", at(), 500.0), ("stuffy", at(), 1500.0)])
    fact_files = tmp_path.glob("memory/facts/*/*/*.parquet")
    run_with_unreadable_files(
        fact_files,
        lambda: harness.take_in([("calm", RESET, 900.0), ("calm", at(hours=1), 900.0)]),
    )
    harness.take_in([("stuffy", at(), 1500.0)])
    assert harness.table.last_commit() == "after-2"


def test_day_log_recovers_crashed_append_idempotently_and_writes_sorted_files(
    spark, tmp_path, monkeypatch
):
    rows = [(name, time) for name in "dbca" for time in (at(), at(days=-30_000), None)]
    log = DayLog(spark, tmp_path, "name string, time timestamp", "time", ["name"])
    original_rename = Folder.rename

    def crash_on_last_partition(source, target):
        if f"={day_number(at())}/" in target.path:
            raise SimulatedCrash("made up")
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "rename", crash_on_last_partition)
        log.append(table(spark, rows, log.schema), "first")
    for commit_id, batch in [
        ("first", rows),
        ("first", rows),
        ("empty", []),
        ("second", rows[:1]),
    ]:
        log.append(table(spark, batch, log.schema), commit_id)

    assert_same_rows(log.read_days(log.days()), rows + rows[:1])
    assert_same_rows(log.read_commit("second"), rows[:1])
    assert (
        log.days("second") == [day_number(at())] and log.read_commit("empty").isEmpty()
    )
    names = [
        pq.ParquetFile(path).read()["name"].to_pylist()
        for path in tmp_path.glob("*/commit=first/*.parquet")
    ]
    assert names == [list("abcd")] * 3


def test_day_log_rejects_incompatible_directory_layout(spark, tmp_path):
    AppendTable(spark, tmp_path, "time timestamp").append(
        table(spark, [(at(),)], "time timestamp")
    )
    with pytest.raises(ValueError, match="other than a log"):
        DayLog(spark, tmp_path, "time timestamp", "time")
