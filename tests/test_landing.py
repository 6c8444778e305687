"""Tests for draining a landing folder in size-limited micro-batches, using synthetic files."""

import json
import os
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.builders import SimulatedCrash, with_crashing_ledger, make_envelope, record
from tests.comparison import assert_same_rows, collect_rows
from wattloom import cli
from wattloom.ingest import Warehouse
from wattloom.sensors import GAS
from wattloom.sinks import CatalogTable
from wattloom.sources.queue import stream_messages
from wattloom.sources.schemas import LANDED_MESSAGES
from wattloom.streaming import landing as landing_module
from wattloom.streaming.consumer import (
    INGEST_METRICS_NAME,
    consume_landing,
    drain_landing,
)
from wattloom.streaming.landing import LandingFolder

AIR = make_envelope("iaq", record(value=1))
GAS_BODY = make_envelope("gas", record(temp=2), record(temp=3))


class LandingHarness:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count(100)
        self.folder = root / "in box+1"
        self.archive = root / "archive"
        self.checkpoint = str(root / "progress")
        self.warehouse = Warehouse.at(
            spark, root / "w", LANDED_MESSAGES, routes={"iaq": "air", "gas": "gas"}
        )
        self.folder.mkdir()

    def drop(self, name, *bodies):
        """Write a landing file with a later mtime than all previous files and return its size in bytes."""
        path = self.folder / name
        mtime_offset = next(self.numbers)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "".join(
                json.dumps({"receipt_id": next(self.numbers), "body": body}) + "\n"
                for body in bodies
            )
        )
        os.utime(path, (1e9 + mtime_offset, 1e9 + mtime_offset))
        return path.stat().st_size

    def landing(self, limit=1 << 20):
        return LandingFolder(
            self.spark, self.folder, self.archive, "json", LANDED_MESSAGES, limit
        )

    def drain(self, limit=1 << 20, warehouse=None, **options):
        return drain_landing(
            self.landing(limit), warehouse or self.warehouse, self.checkpoint, **options
        )

    def waiting(self):
        files = (path for path in self.folder.rglob("*") if path.is_file())
        return {str(path.relative_to(self.folder)): path.read_bytes() for path in files}

    def archived(self):
        files = (path for path in self.archive.glob("[!_]*/**/*") if path.is_file())
        return {
            str(Path(*path.relative_to(self.archive).parts[1:])): path.read_bytes()
            for path in files
        }


@pytest.fixture
def site(spark, tmp_path):
    return LandingHarness(spark, tmp_path)


def test_mixed_size_files_are_batched_by_byte_limit_and_archived_unchanged(site):
    line_bytes = site.drop("a b.json", AIR)
    for name, line_count in {
        "b+%41.json": 2,
        "2024/03/별관.json": 9,
        "day=4/d.json": 1,
        "e.json": 3,
    }.items():
        site.drop(name, *[AIR] * line_count)
    site.drop("nothing.json")
    original_files = site.waiting()

    files_df = site.drain(limit=3 * line_bytes)
    assert_same_rows(
        files_df.select(
            "file", "batch", col("file_bytes") / line_bytes, "rows_written", "archived"
        ),
        [
            ("a b.json", 1, 1.0, 1, True),
            ("b+%41.json", 1, 2.0, 2, True),
            ("2024/03/별관.json", 2, 9.0, 9, True),
            ("day=4/d.json", 3, 1.0, 1, True),
            ("e.json", 4, 3.0, 3, True),
        ],
    )
    assert (site.waiting(), site.archived()) == ({}, original_files)
    assert site.drain().count() == 5 and site.warehouse.readings().count() == 16


def test_files_are_archived_only_after_commit_and_crashes_cause_no_duplicates(
    site, monkeypatch
):
    for name in "abc":
        site.drop(f"{name}.json", AIR, "{")
    original_files = site.waiting()

    def crash(*_):
        raise SimulatedCrash("made up")

    def crash_after_first_move(moves):
        source, target = next(iter(moves))
        source.rename(target)
        crash()

    with pytest.raises(StreamingQueryException, match="before acknowledging"):
        site.drain(warehouse=with_crashing_ledger(site.warehouse))
    assert site.waiting() == original_files
    for patch_target, name, stub, expected_pending in [
        (LandingFolder, "record", crash, 3),
        (landing_module, "rename_all", crash_after_first_move, 2),
    ]:
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patcher.setattr(patch_target, name, stub)
            site.drain()
        assert len(site.waiting()) == expected_pending
    assert sorted(collect_rows(site.landing().files().select("archived"))) == [
        (False,),
        (False,),
        (True,),
    ]

    assert (
        collect_rows(
            site.drain().select("deliveries", "held", "rows_written", "archived")
        )
        == [(2, 1, 1, True)] * 3
    )
    assert (site.waiting(), site.archived()) == ({}, original_files)
    assert site.warehouse.readings().count() == 3
    assert (
        collect_rows(site.warehouse.ledger.read().select("body").dropna())
        == [("{",)] * 3
    )


def test_files_skipped_by_the_stream_are_not_archived(site):
    site.drop("a.json", AIR)
    site.drain()
    site.drop("a.json", AIR, AIR)
    site.drop("b.json._COPYING_", AIR)
    assert collect_rows(site.drain().select("deliveries", "archived")) == [(1, False)]
    assert sorted(site.waiting()) == ["a.json", "b.json._COPYING_"]


def test_metrics_and_receipts_match_ledger_when_a_table_write_fails(spark, site):
    site.drop("a.json", AIR, AIR, GAS_BODY, make_envelope("gas"))
    site.drop("b.json", AIR, "{", make_envelope("heat", record()))
    missing_table = CatalogTable(spark, "no_such_table", GAS.schema)
    failing_warehouse = replace(
        site.warehouse,
        destinations={**site.warehouse.destinations, "gas": missing_table},
    )
    receipts = []
    query = consume_landing(
        site.landing(limit=1),
        failing_warehouse,
        site.checkpoint,
        on_commit=receipts.append,
    )
    query.awaitTermination()

    assert [
        progress.observedMetrics[INGEST_METRICS_NAME].asDict()
        for progress in query.recentProgress
    ] == [
        {"deliveries": 4, "refused": 0, "iaq_rows": 2, "gas_rows": 2},
        {"deliveries": 3, "refused": 2, "iaq_rows": 1, "gas_rows": 0},
    ]
    write_results = [
        (receipt.rows_written, receipt.failed_tables) for receipt in receipts
    ]
    assert write_results == [({"iaq": 2}, ("gas",)), ({"iaq": 1}, ())]
    assert receipts == [
        failing_warehouse.receipt(receipt.commit_id) for receipt in receipts
    ]
    files_df = site.landing().files().select("file", "held", "rows_written", "archived")
    assert_same_rows(files_df, [("a.json", 1, 2, True), ("b.json", 2, 1, True)])


def test_rejects_invalid_archive_paths_and_batch_limits(spark, site):
    for archive in (site.folder, site.folder / "done", site.root):
        with pytest.raises(ValueError):
            LandingFolder(spark, site.folder, archive)
    for limits in (
        {"files_per_batch": 1, "bytes_per_batch": 1},
        {"bytes_per_batch": 0},
    ):
        with pytest.raises(ValueError):
            stream_messages(spark, str(site.folder), **limits)


def test_cli_reports_each_batch(site, capsys):
    site.drop("a.json", AIR)
    site.drop("b.json", GAS_BODY)
    source_args = [
        str(site.folder),
        "--format",
        "json",
        "--feed",
        "landed",
        "--archive",
        str(site.archive),
    ]
    options = [
        "--bytes-per-batch",
        "1",
        "--pause-after",
        "2",
        "--report",
        "--checkpoint",
        site.checkpoint,
    ]
    assert (
        cli.main(
            ["consume", *source_args, *options, "--warehouse", str(site.root / "w")]
        )
        == 0
    )
    receipts = map(json.loads, capsys.readouterr().out.splitlines())
    assert [receipt["rows_written"] for receipt in receipts] == [
        {"iaq": 1},
        {"gas": 2},
    ] and not site.waiting()
