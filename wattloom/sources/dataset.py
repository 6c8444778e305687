"""Read feeds, stored readings and routes from a directory of Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wattloom import folders
from wattloom.folders import Folder
from wattloom.operators.records import is_known_type
from wattloom.sensors import SENSORS, SensorType
from wattloom.sinks import AppendTable
from wattloom.sources import schemas
from wattloom.sources.queue import stream_messages

# Spark's minimum input split size, which applies regardless of how expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 << 20
# Compressed input size that takes about 250 ms to parse as JSON.
_PARSE_SPLIT_BYTES = 256 << 10


@dataclass(frozen=True)
class Dataset:
    """A set of ``<name>.parquet`` tables under ``path``, each a single file or a directory.

    ``path`` may also point to a warehouse populated by ingestion, in which case readings come from its tables.
    """

    spark: SparkSession
    path: str

    def queue_messages(self) -> DataFrame:
        return self._feed("queue_messages", schemas.QUEUE_MESSAGES)

    def deliveries(self) -> DataFrame:
        """Read the queue messages without repartitioning, for jobs that don't parse message bodies."""
        return self._read("queue_messages", schemas.QUEUE_MESSAGES)

    def queue_stream(self) -> DataFrame:
        return self._spread(
            stream_messages(self.spark, self._location("queue_messages")),
            "queue_messages",
        )

    def relayed_messages(self) -> DataFrame:
        return self._feed("relayed_messages", schemas.RELAYED_MESSAGES)

    def direct_envelopes(self) -> DataFrame:
        return self._feed("direct_envelopes", schemas.DIRECT_ENVELOPES)

    def decoded_envelopes(self) -> DataFrame:
        return self._read("decoded_envelopes", schemas.DECODED_ENVELOPES)

    def bulk_batches(self) -> DataFrame:
        return self._feed("bulk_batches", schemas.BULK_BATCHES)

    def readings(self, sensor: SensorType) -> DataFrame:
        if self._is_warehouse:
            return AppendTable(
                self.spark, f"{self.path}/{sensor.name}", sensor.schema
            ).read()
        return self._read(f"{sensor.name}_readings", sensor.schema)

    def stored(
        self, sensors: Sequence[SensorType] = SENSORS
    ) -> dict[SensorType, DataFrame]:
        return {sensor: self.readings(sensor) for sensor in sensors}

    def routes(self, sensors: Sequence[SensorType] = SENSORS) -> dict[str, str]:
        """Map sensor type to destination table name for each of ``sensors`` that has a route."""
        routes_df = self._read("sensor_routes", schemas.SENSOR_ROUTES)
        return dict(
            routes_df.filter(
                is_known_type(col("sensor_type"), sensors) & (col("table_name") != "")
            ).collect()
        )

    @cached_property
    def _is_warehouse(self) -> bool:
        return (Folder(self.spark, self.path) / "ledger").exists()

    def _location(self, name: str) -> str:
        return f"{str(self.path).rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name))

    def _feed(self, name: str, schema: StructType) -> DataFrame:
        return self._spread(self._read(name, schema), name)

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a feed for parallel parsing if its scan yields too few splits to use all cores."""
        if folders.is_remote(self.spark):
            return df
        parallelism = self.spark.sparkContext.defaultParallelism
        size_bytes = Folder(self.spark, self._location(name)).size()
        if not _PARSE_SPLIT_BYTES < size_bytes < parallelism * _MIN_SPLIT_BYTES:
            return df
        return df.repartition(
            min(parallelism, math.ceil(size_bytes / _PARSE_SPLIT_BYTES)), df.columns[0]
        )
