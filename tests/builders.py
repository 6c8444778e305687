"""Builders for small synthetic test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.ingest import Warehouse
from wattloom.sensors import SensorType
from wattloom.sinks import AppendTable
from wattloom.sources.schemas import QUEUE_MESSAGES

# This date is a Monday.
START = datetime(2024, 3, 4, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def stored(
    spark: SparkSession,
    sensor: SensorType,
    rows: Iterable[tuple[str, datetime | None, dict]],
) -> DataFrame:
    """Build stored readings from (point, time, measures) tuples. The building is 'B' unless the measures override it."""
    readings = (
        {
            "building_id": "B",
            "measurement_point_id": point,
            "recorded_at": time,
            **values,
        }
        for point, time, values in rows
    )
    return table(spark, readings, sensor.schema)


def record(
    point: str = "P",
    time: datetime | str | None = START,
    building: str | None = "B",
    **measures: object,
) -> dict:
    recorded_at = time.isoformat() if isinstance(time, datetime) else time
    return {
        "building_id": building,
        "measurement_point_id": point,
        **measures,
        "recorded_at": recorded_at,
    }


def make_envelope(sensor_type: object, *records: object, building: object = "B") -> str:
    return json.dumps(
        {"sensor_type": sensor_type, "building_id": building, "data": list(records)}
    )


def make_delivery(receipt_id: int, body: str, **overrides: object) -> dict:
    defaults = {
        "message_id": f"m{receipt_id}",
        "poll_id": receipt_id,
        "sent_at": START,
        "received_at": at(seconds=1),
    }
    return {"receipt_id": receipt_id, **defaults, "body": body, **overrides}


def make_queue_df(spark: SparkSession, messages: Iterable[str | dict]) -> DataFrame:
    """Build a queue DataFrame from message bodies (numbered from 0) or complete delivery dicts."""
    return table(
        spark,
        (
            row if isinstance(row, dict) else make_delivery(n, row)
            for n, row in enumerate(messages)
        ),
        QUEUE_MESSAGES,
    )


class SimulatedCrash(Exception):
    pass


class CrashingLedger(AppendTable):
    def append(self, rows, commit_id=None):
        raise SimulatedCrash("before acknowledging")


def with_crashing_ledger(warehouse: Warehouse) -> Warehouse:
    """Return a copy of the warehouse that fails after writing readings but before acknowledging them."""
    ledger = warehouse.ledger
    return replace(
        warehouse,
        ledger=CrashingLedger(ledger.spark, ledger.folder.path, ledger.schema),
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
