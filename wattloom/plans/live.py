"""Streaming jobs that incrementally update tables from the queue and stop once it is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom.sensors import GEMS
from wattloom.session import new_scratch_path
from wattloom.sources.dataset import Dataset
from wattloom.streaming import views


def stream_hourly_iaq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics for each air-quality measurement point."""
    return _run_stream_to_table(
        spark, data_dir, views.hourly_iaq_table, views.keep_hourly_iaq
    )


def stream_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily consumption of each electricity meter."""
    daily_df = _run_stream_to_table(
        spark, data_dir, views.daily_energy_table, views.keep_daily_energy
    )
    return daily_df.drop("first_at", "previous_at", "next_at")


def stream_iaq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an air-quality measurement point exceeded its threshold."""
    return _run_stream_to_table(
        spark, data_dir, views.iaq_alerts_table, views.keep_iaq_alerts
    )


def stream_building_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each building's traffic into periods of continuous activity."""
    return _run_stream_to_table(
        spark, data_dir, views.building_sessions_table, views.keep_building_sessions
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery count, held ratio and row count per sensor type over a one-hour sliding window."""
    return _run_stream_to_table(
        spark, data_dir, views.ingest_health_table, views.keep_ingest_health
    )


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued power readings that fall outside their meter's historical range."""
    dataset = Dataset(spark, data_dir)
    base_path = new_scratch_path(spark, "range-alerts")
    table = views.range_alerts_table(spark, f"{base_path}/table")
    views.flag_out_of_range(
        dataset.queue_stream(), dataset.readings(GEMS), table, f"{base_path}/checkpoint"
    ).awaitTermination()
    return table.read()


def _run_stream_to_table(
    spark: SparkSession, data_dir: str, table_factory: Callable, start_query: Callable
) -> DataFrame:
    base_path = new_scratch_path(spark, "live")
    table = table_factory(spark, f"{base_path}/table")
    start_query(
        Dataset(spark, data_dir).queue_stream(), table, f"{base_path}/checkpoint"
    ).awaitTermination()
    return table.read()
