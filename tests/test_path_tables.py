"""Tests for path-based tables in several file formats and V2 catalog tables, using synthetic rows."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tests.builders import at, make_envelope, make_queue_df, record, settings, stored
from tests.comparison import assert_same_rows, collect_rows
from wattloom import cli, ingest
from wattloom.sensors import GAS, HEAT, IAQ
from wattloom.sinks import (
    CatalogTable,
    ConnectorTable,
    FileTable,
    SchemaMismatch,
    path_table,
    paths,
)
from wattloom.sinks.commits import get_write_failure_reason

FORMATS = ["parquet", "orc", "json", "csv"]
AIR = make_envelope("iaq", record(value=1))
GAS_BODY = make_envelope("gas", record(temp=2))


def gas(spark, *temperatures):
    return stored(
        spark,
        GAS,
        [("P", at(), {"temp": float(temp), "pressure": 0.5}) for temp in temperatures],
    )


def snapshot_directory(directory):
    return {
        path: path.is_file() and path.read_bytes()
        for path in Path(directory).rglob("*")
    }


@pytest.mark.parametrize("file_format", FORMATS)
def test_formats_round_trip_identifiers_numbers_and_timestamps(
    spark, tmp_path, file_format
):
    names = [
        "",
        " a ",
        "A",
        "é",
        "e\u0301",
        'q"u,o\\te',
        "two\nlines\r\n",
        "null",
        "\\N",
        "007",
        "#별관",
    ]
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        0.0,
        1.0,
        -2.5,
        1e22,
    ]
    early = datetime(1969, 7, 20, 20, 17, 40, 999_999, UTC)
    late = datetime(9999, 12, 31, tzinfo=UTC)
    timestamps = [None, at(microseconds=1), early, late]
    rows = [
        (name, timestamps[i % 4], {"building_id": name, "value": values[i]})
        for i, name in enumerate(names)
    ]
    df = stored(spark, IAQ, rows)
    table = path_table(spark, tmp_path / "t", IAQ.schema, file_format)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert [
            table.append(df.limit(0), "_none"),
            table.append(df, "_a"),
            table.append(df, "_a"),
        ] == [0, 11, 0]
    reopened = path_table(spark, tmp_path / "t", IAQ.schema, file_format)
    assert sorted(map(repr, collect_rows(reopened.read()))) == sorted(
        map(repr, collect_rows(df))
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_append_preserves_existing_files_and_is_visible_to_native_readers(
    spark, tmp_path, file_format
):
    existing_df = gas(spark, 1)
    path = str(tmp_path / "t")
    existing_df.select(existing_df.columns[::-1]).write.format(file_format).save(
        path, header=True
    )
    table = FileTable(spark, path, GAS.schema, file_format)
    assert [
        table.append(gas(spark, 2, 2), "a"),
        table.append(gas(spark, 3), "a-1"),
    ] == [2, 1]

    assert_same_rows(table.read(), gas(spark, 1, 2, 2, 3))
    assert_same_rows(table.read("a"), gas(spark, 2, 2))
    native_df = spark.read.format(file_format).load(path, header=True)
    assert set(native_df.columns) == set(GAS.schema.names)
    assert sorted(collect_rows(native_df.select(col("temp").cast("double")))) == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_incompatible_path_is_rejected_and_left_unchanged(spark, tmp_path, file_format):
    FileTable(spark, tmp_path / "gas", GAS.schema, file_format).append(gas(spark, 1))
    heat_df = stored(spark, HEAT, [("P", at(), {})])
    other_format = FORMATS[FORMATS.index(file_format) - 1]
    FileTable(spark, tmp_path / "other format", HEAT.schema, other_format).append(
        heat_df
    )
    heat_df.write.partitionBy("building_id").format(file_format).save(
        str(tmp_path / "partitioned")
    )
    (tmp_path / "file").write_text("not a folder")

    before = snapshot_directory(tmp_path)
    for name in ("gas", "other format", "partitioned", "file"):
        with pytest.raises(SchemaMismatch):
            FileTable(spark, tmp_path / name, HEAT.schema, file_format).append(heat_df)
    assert snapshot_directory(tmp_path) == before


def test_retry_completes_append_after_write_or_rename_failure(
    spark, tmp_path, monkeypatch
):
    table = FileTable(spark, tmp_path / "t", GAS.schema, "orc")
    df = gas(spark, 1, 2, 3).repartitionByRange(3, "temp")
    with pytest.raises(Exception, match="lost"):
        table.append(
            df.withColumn(
                "temp", when(col("temp") == 2, raise_error("lost")).otherwise(1.0)
            ),
            "a",
        )
    assert table.read().isEmpty() and not table.has_commit("a")

    def fail_after_first_rename(moves):
        source, target = next(iter(moves))
        source.rename(target)
        raise OSError("made-up failure while moving files")

    with monkeypatch.context() as patch, pytest.raises(
        paths.IncompleteAppendError
    ) as exc_info:
        patch.setattr(paths, "rename_all", fail_after_first_rename)
        table.append(df, "a")
    assert (
        table.read().count() == 1 and get_write_failure_reason(exc_info.value) is None
    )
    table.append(gas(spark, 9), "a")
    assert_same_rows(table.read(), df)


@pytest.mark.parametrize("has_commit_column", [False, True])
def test_connector_table_uses_single_append_by_path(spark, tmp_path, has_commit_column):
    """Use Spark's built-in ORC writer as a stand-in for a table format connector."""
    seed_df = gas(spark, 1).select(GAS.schema.names[::-1])
    (
        seed_df.withColumn("commit_id", lit("old")) if has_commit_column else seed_df
    ).write.orc(str(tmp_path / "t"))
    table = ConnectorTable(spark, tmp_path / "t", GAS.schema, "orc")
    assert [table.append(gas(spark, 2), "a"), table.append(gas(spark, 2), "a")] == [
        1,
        0 if has_commit_column else 1,
    ]
    assert_same_rows(table.read().distinct(), gas(spark, 1, 2))
    with pytest.raises(SchemaMismatch):
        ConnectorTable(spark, tmp_path / "t", HEAT.schema, "orc").check()
    assert isinstance(
        path_table(spark, tmp_path / "t", GAS.schema, "iceberg"), ConnectorTable
    )


def test_ingest_into_paths_validates_all_paths_first_and_is_idempotent(spark, tmp_path):
    gas(spark, 1).write.orc(str(tmp_path / "gas"))
    feeds = {"queue": make_queue_df(spark, [AIR, AIR, GAS_BODY, "{"])}
    before = snapshot_directory(tmp_path)

    def load(**dir_names):
        table_paths = {
            sensor: str(tmp_path / name) for sensor, name in dir_names.items()
        }
        return ingest.ingest_into_paths(
            spark, feeds, table_paths, str(tmp_path / "ledgers"), "march", "orc"
        )["queue"]

    with pytest.raises(SchemaMismatch):
        load(iaq="air", heat="gas")
    with pytest.raises(ValueError):
        load(iaq="air", test="air/")
    assert snapshot_directory(tmp_path) == before
    assert [load(iaq="air", gas="gas").rows_written for _ in range(2)] == [
        {"gas": 1, "iaq": 2},
        {},
    ]
    assert [
        spark.read.orc(str(tmp_path / name)).count() for name in ("air", "gas")
    ] == [2, 2]


def test_cli_streams_into_path_tables_and_withdraws_commits(spark, tmp_path, capsys):
    make_queue_df(spark, [AIR, GAS_BODY]).write.parquet(str(tmp_path / "landing"))
    target_args = [
        "--warehouse",
        f"{tmp_path}/w",
        "--path",
        f"gas={tmp_path}/gas",
        "--table-format",
        "orc",
    ]
    source_args = [f"{tmp_path}/landing", "--checkpoint", f"{tmp_path}/progress"]
    assert cli.main(["consume", *source_args, "--report", *target_args]) == 0
    receipt = json.loads(capsys.readouterr().out)
    assert (receipt["rows_written"], receipt["held"]) == ({"gas": 1}, {"unrouted": 1})
    assert collect_rows(spark.read.orc(f"{tmp_path}/gas").select("temp")) == [(2.0,)]

    table = FileTable(spark, tmp_path / "gas", GAS.schema, "orc")
    table.append(gas(spark, 5), f"{receipt['commit_id']}0")
    assert cli.main(["withdraw", receipt["commit_id"], *target_args]) == 0
    assert json.loads(capsys.readouterr().out) == {"withdrawn_from": ["gas"]}
    assert table.append(
        gas(spark, 2), receipt["commit_id"]
    ) == 0 and not table.withdraw(receipt["commit_id"])
    assert_same_rows(table.read(), gas(spark, 5))


def test_v2_table_uses_connector_commit_protocol(spark, tmp_path):
    log_path = str(tmp_path / "commits.jsonl")

    class RowsCommitMessage(WriterCommitMessage):
        def __init__(self, rows):
            self.rows = rows

    class RecordingWriter(DataSourceWriter):
        def write(self, rows):
            return RowsCommitMessage([[row.temp, row.pressure] for row in rows])

        def commit(self, messages):
            with open(log_path, "a") as log_file:
                print(
                    json.dumps(
                        sorted(row for message in messages for row in message.rows)
                    ),
                    file=log_file,
                )

    class Recording(DataSource):
        """Fake connector that logs the rows of each commit."""

        def writer(self, schema, overwrite):
            return RecordingWriter()

    spark.dataSource.register(Recording)
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in reversed(GAS.schema.fields)
    )
    spark.sql(f"CREATE TABLE gas_v2 ({columns}) USING Recording")
    spark.sql(f"CREATE TABLE gas_v1 ({columns}) USING orc")
    v2_table, v1_table = (
        CatalogTable(spark, name, GAS.schema) for name in ("gas_v2", "gas_v1")
    )
    assert [
        table.append(gas(spark, 1, 2))
        for table in (v2_table, v2_table, v1_table, v1_table)
    ] == [2, 2, 2, 2]
    assert (v2_table.is_v2, v1_table.is_v2) == (True, False)
    assert (
        list(map(json.loads, Path(log_path).read_text().splitlines()))
        == [[[1, 0.5], [2, 0.5]]] * 2
    )
    assert_same_rows(v1_table.read(), gas(spark, 1, 2, 1, 2))
