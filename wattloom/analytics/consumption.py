"""Consumption metrics derived from cumulative meter counters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattloom.operators.records import union_by_type
from wattloom.operators.series import (
    daily_counter_increases,
    deduplicated_samples,
    samples_by_measure,
    slice_for,
)
from wattloom.operators.skew import top_per_key
from wattloom.sensors import BUILDING_COL, GAS, GEMS, HEAT, POINT_KEY, SensorType

# For each sensor type, maps its consumption counters to output column names.
_CONSUMPTION_COLUMNS = {
    GEMS: {"kwh_sum": "electricity_kwh", "kwh_export_sum": "export_kwh"},
    HEAT: {"cumulative_heat": "heat_used"},
    GAS: {"cumulative_flow": "gas_used"},
}


def compute_daily_consumption(tables: Mapping[SensorType, DataFrame]) -> DataFrame:
    """Sum electricity, export, heat and gas per building and day. Counter increases count on the day they are observed."""
    counters = {
        sensor: samples_by_measure(tables[sensor], list(column_map))
        for sensor, column_map in _CONSUMPTION_COLUMNS.items()
    }
    slice_length = slice_for(*(tables[sensor] for sensor in _CONSUMPTION_COLUMNS))
    daily_increases = daily_counter_increases(
        union_by_type(counters), [*POINT_KEY, "measure"], slice_length
    ).filter(col("rise").isNotNull())
    totals = (
        F.sum(when(col("measure") == counter, col("rise"))).alias(output_col)
        for column_map in _CONSUMPTION_COLUMNS.values()
        for counter, output_col in column_map.items()
    )
    return daily_increases.groupBy(BUILDING_COL, "day").agg(*totals)


def rank_top_consumers(gems: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` buildings by electricity consumption per day, with their share of the daily total."""
    kwh = col("kwh")
    daily_increases = daily_counter_increases(
        deduplicated_samples(gems, "kwh_sum"), POINT_KEY, slice_for(gems)
    )
    daily_usage = (
        daily_increases.groupBy(BUILDING_COL, "day")
        .agg(F.sum("rise").alias("kwh"))
        .filter(kwh > 0)
    )
    top_consumers = top_per_key(
        daily_usage, ["day"], [F.round(kwh, 3).desc(), BUILDING_COL], top_n, "place"
    )
    totals = daily_usage.groupBy("day").agg(F.sum(kwh).alias("total"))
    return top_consumers.join(totals, "day").select(
        "day", "place", BUILDING_COL, kwh, (kwh / col("total")).alias("share")
    )
