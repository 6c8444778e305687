from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import at, settings, stored
from tests.comparison import assert_same_rows, collect_rows
from wattloom.sensors import GAS, IAQ, READING_KEY, TIME_COL
from wattloom.session import drop_scratch, materialize, new_scratch_path
from wattloom.sinks import AppendTable, CatalogTable, DailyTable, SchemaMismatch


def air(spark, *rows):
    return stored(
        spark, IAQ, ((point, time, {"value": value}) for point, time, value in rows)
    )


def values(table):
    return sorted(value for (value,) in collect_rows(table.read().select("value")))


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "value", when(col("value") == 2, raise_error("lost")).otherwise(col("value"))
    )


def test_appends_accumulate_and_are_idempotent_per_commit_id(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "t", IAQ.schema)
    df = air(spark, ("P", at(), 1), ("P", None, 2))
    assert values(table) == []
    assert [
        table.append(df, "a"),
        table.append(df, "a"),
        table.append(df),
        table.append(df.limit(0)),
    ] == [2, 0, 2, 0]
    assert values(table) == [1, 1, 2, 2]
    assert_same_rows(table.read("a"), df)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, tmp_path):
    df = stored(spark, GAS, [("P", at(), {"pressure": 1.0, "temp": 2.0})])
    df.select(df.columns[::-1]).write.parquet(str(tmp_path / "t"))
    table = AppendTable(spark, tmp_path / "t", GAS.schema)
    table.append(df.select("temp", lit(0).alias("extra"), *df.drop("temp").columns))
    assert_same_rows(table.read(), df.union(df))


def test_append_rejects_schema_mismatch_and_invalid_commit_id(spark, tmp_path):
    df = air(spark, ("P", at(), 1))
    AppendTable(spark, tmp_path / "gas", GAS.schema).append(
        stored(spark, GAS, [("P", at(), {})])
    )
    for path, mismatched_df in [
        ("gas", df),
        ("new", df.drop("value")),
        ("new", df.withColumn("value", lit("1"))),
    ]:
        with pytest.raises(SchemaMismatch):
            AppendTable(spark, tmp_path / path, IAQ.schema).append(mismatched_df)
    with pytest.raises(ValueError):
        AppendTable(spark, tmp_path / "new", IAQ.schema).append(df, "../escape")


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    df = air(spark, ("P", at(), 1), ("P", at(days=1), 2))
    append_table = AppendTable(spark, tmp_path / "log", IAQ.schema)
    daily_table = DailyTable(spark, tmp_path / "daily", IAQ.schema, TIME_COL)
    for table, write in [
        (append_table, append_table.append),
        (daily_table, daily_table.replace),
    ]:
        with pytest.raises(Exception, match="lost"):
            write(with_injected_failure(df), commit_id="c")
        assert values(table) == [] and not table.has_commit("c")
        write(df, commit_id="c")
        assert values(table) == [1, 2] and table.has_commit("c")


@pytest.mark.parametrize("has_commit_column", [False, True])
def test_catalog_tables(spark, has_commit_column):
    name = f"air_{has_commit_column}"
    commit_column_ddl = ", commit_id string" if has_commit_column else ""
    columns = "measurement_point_id string, building_id string, recorded_at timestamp, value double"
    spark.sql(f"CREATE TABLE {name} ({columns}{commit_column_ddl}) USING parquet")
    table = CatalogTable(spark, name, IAQ.schema)
    df = air(spark, ("P", at(), 1))
    assert [table.append(df, "a"), table.append(df, "a")] == [
        1,
        0 if has_commit_column else 1,
    ]
    assert_same_rows(table.read().distinct(), df)
    with pytest.raises(SchemaMismatch):
        CatalogTable(spark, name, GAS.schema).append(
            stored(spark, GAS, [("P", at(), {})])
        )


def test_daily_table_overwrites_only_specified_partitions(spark, tmp_path):
    table = DailyTable(spark, tmp_path / "t", IAQ.schema, TIME_COL)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Seoul"}):
        table.replace(
            air(
                spark,
                ("P", at(hours=23), 1),
                ("P", at(days=1), 2),
                ("P", at(days=2), 3),
                ("P", None, 4),
            )
        )
    assert table.parts() == ["2024-03-04", "2024-03-05", "2024-03-06", "none"]

    table.replace(air(spark, ("P", at(), 5)), ["2024-03-04", "2024-03-05"])
    assert values(table) == [3, 4, 5]
    assert [path.rpartition("=")[2] for path in table.superseded()] == [
        "2024-03-04",
        "2024-03-05",
    ]
    assert len(table.read(["2024-03-06"]).inputFiles()) == 1

    with pytest.raises(ValueError):
        table.replace(air(spark, ("P", at(), 6)), ["2024-03-06"])
    table.replace(air(spark, ("P", at(days=9), 7)))
    assert values(table) == [7]


def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path):
    table = DailyTable(spark, tmp_path / "t", IAQ.schema, TIME_COL)
    table.replace(
        air(
            spark,
            ("P", at(), 1),
            ("P", at(), 2),
            ("Q", at(), 3),
            ("Q", at(), 3),
            ("P", None, 4),
        )
    )
    table.upsert(air(spark, ("P", at(), 5), ("R", at(days=1), 6)), READING_KEY)
    assert values(table) == [3, 3, 4, 5, 6]


def test_scratch_data_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "theirs").write_text("kept")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        str(checkpoint_dir) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert list(checkpoint_dir.glob("wattloom-*"))
    drop_scratch(spark)
    assert (checkpoint_dir / "theirs").exists() and not list(
        checkpoint_dir.glob("wattloom-*")
    )
