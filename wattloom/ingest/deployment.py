"""Deployment entry points that ingest multiple feeds into externally managed tables, by catalog name or path."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.ingest.feeds import FEEDS
from wattloom.ingest.warehouse import Receipt, Warehouse, ledger_schema
from wattloom.sensors import SENSORS, SensorType
from wattloom.sinks import AppendTable, CatalogTable, no_rows, path_table


def ingest_into_catalog(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    tables: Mapping[str, str],
    ledger_prefix: str,
    load_id: str,
    table_format: str | None = None,
    sensors: Sequence[SensorType] = SENSORS,
) -> dict[str, Receipt]:
    """Ingest ``feeds``, keyed by their names in ``FEEDS``, into the existing catalog ``tables`` for each sensor type.

    Raises before creating or writing anything if a table is missing or its schema does not match. Each feed is
    committed as ``<load_id>-<feed>``, and its ledger is the table ``<ledger_prefix>_<feed>``, created in
    ``table_format`` if it does not exist. Only the session's SQL interface is used, so Spark Connect is supported.
    """
    sensors_by_name = {sensor.name: sensor for sensor in sensors}
    commit_ids = {name: f"{load_id}-{name}" for name in feeds}
    destinations = {
        name: CatalogTable(
            spark,
            tables[name],
            sensors_by_name[name].schema,
            table_format,
            planned=commit_ids.values(),
        )
        for name in tables
    }
    for destination in destinations.values():
        destination.check()

    receipts = {}
    for name, feed_df in feeds.items():
        ledger = CatalogTable(
            spark,
            f"{ledger_prefix}_{name}",
            ledger_schema(FEEDS[name].schema),
            table_format,
        )
        no_rows(spark, ledger.schema).write.saveAsTable(
            ledger.name, table_format, mode="ignore"
        )
        receipts[name] = FEEDS[name].ingest(
            feed_df, Warehouse(destinations, ledger, tuple(sensors)), commit_ids[name]
        )
    return receipts


def ingest_into_paths(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    paths: Mapping[str, str],
    ledger_root: str,
    load_id: str,
    table_format: str = "parquet",
    sensors: Sequence[SensorType] = SENSORS,
) -> dict[str, Receipt]:
    """Ingest ``feeds``, keyed by their names in ``FEEDS``, into the ``table_format`` tables at the sensor types' ``paths``.

    Raises before writing anything if a path has a different schema or format. Each feed is committed as
    ``<load_id>-<feed>``, so rerunning a load is idempotent and completes any unfinished work. A feed's ledger
    is the Parquet table ``<ledger_root>/<feed>``.
    """
    sensors_by_name = {sensor.name: sensor for sensor in sensors}
    destinations = {
        name: path_table(spark, paths[name], sensors_by_name[name].schema, table_format)
        for name in paths
    }
    if len({destination.name for destination in destinations.values()}) < len(
        destinations
    ):
        raise ValueError("every sensor type needs a path of its own")
    for destination in destinations.values():
        destination.check()

    receipts = {}
    for name, feed_df in feeds.items():
        feed, commit_id = FEEDS[name], f"{load_id}-{name}"
        ledger = AppendTable(spark, f"{ledger_root}/{name}", ledger_schema(feed.schema))
        warehouse = Warehouse(destinations, ledger, tuple(sensors))
        receipts[name] = (
            Receipt(commit_id)
            if ledger.has_commit(commit_id)
            else feed.ingest(feed_df, warehouse, commit_id)
        )
    return receipts
