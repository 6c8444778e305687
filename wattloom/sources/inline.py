"""Create small feeds from in-memory data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.schemas import BULK_BATCHES, DIRECT_ENVELOPES


def create_direct_feed(spark: SparkSession, envelopes: Iterable[object]) -> DataFrame:
    """Create a direct feed from JSON strings or dictionaries. Other values get a null body and fail validation."""

    def serialize_envelope(envelope: object) -> str | None:
        if isinstance(envelope, Mapping):
            return json.dumps(dict(envelope), default=str)
        return envelope if isinstance(envelope, str) else None

    return spark.createDataFrame(
        list(enumerate(map(serialize_envelope, envelopes))), DIRECT_ENVELOPES
    )


def create_bulk_feed(
    spark: SparkSession, sensor_type: str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a bulk feed with a single batch of records, each a dictionary or a sequence in schema order."""
    return spark.createDataFrame(
        [(0, sensor_type, [json.dumps(record, default=str) for record in records])],
        BULK_BATCHES,
    )
