"""Tests for catalog ingestion, commit rollback, erasure and schema evolution, using synthetic data."""

import json
from pathlib import Path

import pytest

from tests.builders import at, make_envelope, make_queue_df, record, stored, table
from tests.comparison import assert_same_rows, collect_rows
from wattloom import cli, folders, ingest
from wattloom.ingest import Warehouse
from wattloom.sensors import GAS, IAQ
from wattloom.sinks import AppendTable, CatalogTable, SchemaMismatch, no_rows
from wattloom.sources import schemas

AIR = make_envelope("iaq", record(value=1))
GAS_BODY = make_envelope("gas", record(temp=2))


@pytest.fixture
def database(spark, tmp_path):
    name = f"db_{tmp_path.name.lower()}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    iaq_ddl = "value double, recorded_at timestamp, building_id string, measurement_point_id string, commit_id string"
    spark.sql(f"CREATE TABLE {name}.air ({iaq_ddl}) USING orc")
    return name


@pytest.fixture
def as_a_remote_client(monkeypatch):
    """Force the Spark Connect code paths and fail on any use of the JVM file system API."""
    monkeypatch.setattr(folders, "is_remote", lambda spark: True)
    monkeypatch.delattr(folders, "_HadoopFiles")


def test_catalog_ingest_is_idempotent_and_needs_no_directory(
    spark, database, monkeypatch
):
    monkeypatch.delattr(folders.Folder, "__init__")
    args = (
        {"queue": make_queue_df(spark, [AIR, AIR, GAS_BODY])},
        {"iaq": f"{database}.air"},
        f"{database}.ledger",
        "a",
    )
    result = ingest.ingest_into_catalog(spark, *args, table_format="orc")["queue"]
    assert (result.rows_written, result.held) == ({"iaq": 2}, {"unrouted": 1})
    assert (
        ingest.ingest_into_catalog(spark, *args, table_format="orc")[
            "queue"
        ].rows_written
        == {}
    )
    assert (
        spark.table(f"{database}.air").count(),
        spark.table(f"{database}.ledger_queue").count(),
    ) == (2, 3)


def test_catalog_ingest_leaves_no_staging_tables(spark, database):
    ingest.ingest_into_catalog(
        spark,
        {"queue": make_queue_df(spark, [AIR])},
        {"iaq": f"{database}.air"},
        f"{database}.l",
        "a",
    )
    table_names = {
        entry.name
        for entry in spark.catalog.listTables(database)
        if not entry.isTemporary
    }
    assert table_names == {"air", "air_commits", "l_queue", "l_queue_commits"}


@pytest.mark.parametrize("gas_table", ["air", "missing"])
def test_invalid_destination_is_rejected_before_any_write(spark, database, gas_table):
    destinations = {"iaq": f"{database}.air", "gas": f"{database}.{gas_table}"}
    with pytest.raises(Exception, match=gas_table):
        ingest.ingest_into_catalog(
            spark,
            {"queue": make_queue_df(spark, [AIR])},
            destinations,
            f"{database}.ledger",
            "a",
        )
    assert [
        entry.name
        for entry in spark.catalog.listTables(database)
        if not entry.isTemporary
    ] == ["air"]
    assert spark.table(f"{database}.air").isEmpty()


def test_new_commit_does_not_scan_catalog_table(spark, database, tmp_path):
    iaq_table = CatalogTable(spark, f"{database}.air", IAQ.schema)
    df = stored(spark, IAQ, [("P", at(), {})])
    iaq_table.append(df, "first")
    # Add a corrupt file, so the next append fails only if it scans the table.
    (tmp_path / "catalog/air/damaged.orc").write_text("made up to be unreadable")
    assert iaq_table.append(df, "second") == 1


def test_rollback_is_permanent_and_keeps_identical_rows_from_other_commits(
    spark, tmp_path, capsys
):
    warehouse = Warehouse.at(spark, tmp_path, schemas.QUEUE_MESSAGES)
    for commit_id, bodies in {
        "early": [AIR],
        "bad": [AIR, GAS_BODY, "{"],
        "late": [AIR],
    }.items():
        ingest.ingest_messages(make_queue_df(spark, bodies), warehouse, commit_id)
    assert cli.main(["withdraw", "bad", "--warehouse", str(tmp_path)]) == 0
    assert json.loads(capsys.readouterr().out) == {"withdrawn_from": ["iaq", "gas"]}
    assert warehouse.withdraw("bad") == []
    assert (
        ingest.ingest_messages(
            make_queue_df(spark, [AIR]), warehouse, "bad"
        ).rows_written
        == {}
    )
    assert_same_rows(warehouse.balance(), [("iaq", 2, 0, 0, 2, 2)])


def test_schema_evolution_keeps_existing_files_and_accepts_all_record_formats(
    spark, tmp_path
):
    old_warehouse = Warehouse.at(spark, tmp_path, schemas.QUEUE_MESSAGES, sensors=[IAQ])
    ingest.ingest_messages(make_queue_df(spark, [AIR]), old_warehouse)
    original_files = old_warehouse.destinations["iaq"].read().inputFiles()
    extended_iaq = IAQ.extended("rssi").extended("battery")
    for _ in range(2):
        AppendTable(spark, tmp_path / "iaq", IAQ.schema).widen(extended_iaq.schema)
    assert [path.name for path in Path(tmp_path / "iaq/_schemas").iterdir()] == [
        "000000"
    ]

    new_warehouse = Warehouse.at(
        spark, tmp_path, schemas.QUEUE_MESSAGES, sensors=[extended_iaq]
    )
    valid_body = make_envelope(
        "iaq",
        ["B", "P", 2, "x"],
        ["B", "P", 3, -70, "x"],
        ["B", "P", 4, -70, 99, "x"],
        record(battery=5),
    )
    invalid_bodies = [
        make_envelope("iaq", record(value=6, rssi="weak")),
        make_envelope("iaq", ["B", "P", "x"]),
    ]
    assert ingest.ingest_messages(
        make_queue_df(spark, [valid_body, *invalid_bodies]), new_warehouse
    ).held == {"bad_record": 2}
    assert_same_rows(
        new_warehouse.readings().select("value", "rssi", "battery"),
        [
            (1.0, None, None),
            (2.0, None, None),
            (3.0, -70.0, None),
            (4.0, -70.0, 99.0),
            (None, None, 5.0),
        ],
    )
    assert set(original_files) < set(
        new_warehouse.destinations["iaq"].read().inputFiles()
    )

    old_schema_table = AppendTable(spark, tmp_path / "iaq", IAQ.schema)
    for invalid_call in (
        lambda: old_schema_table.append(no_rows(spark, IAQ.schema)),
        lambda: old_schema_table.widen(GAS.schema),
    ):
        with pytest.raises(SchemaMismatch):
            invalid_call()
    assert collect_rows(old_schema_table.read().groupBy().count()) == [(5,)]
