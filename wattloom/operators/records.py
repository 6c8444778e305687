"""Convert raw records to readings, and readings to table rows.

Between parsing and writing, readings of every sensor type share one compact struct: two identifiers,
an array of measures in schema order, and the raw timestamp string. Invalid records become nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    forall,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from wattloom.functions import json_values as js
from wattloom.functions.columns import named_struct, evaluate_once, switch
from wattloom.functions.times import parse_time
from wattloom.sensors import (
    POINT_KEY,
    READING_KEY,
    SENSORS,
    TIME_COL,
    SensorType,
    get_distinct_measures,
)


def record_schema(sensors: Sequence[SensorType]) -> StructType:
    """Build a superset schema covering the record fields of all ``sensors``."""
    schema = StructType()
    for name in (*POINT_KEY, *get_distinct_measures(sensors), TIME_COL):
        schema.add(name, StringType() if name in READING_KEY else DoubleType())
    return schema


def is_known_type(sensor_type: Column, sensors: Sequence[SensorType]) -> Column:
    """Check whether ``sensor_type`` exactly matches the name of one of ``sensors``; false for null."""
    return sensor_type.isNotNull() & sensor_type.isin(
        [sensor.name for sensor in sensors]
    )


def field_keys(sensor_type: Column, sensors: Sequence[SensorType]) -> Column:
    """Return the marked JSON keys of a sensor type's fields in schema order, or null for an unknown type."""
    keys_by_type = {
        sensor.name: "\n".join(js.STRING_MARKER + name for name in sensor.fields)
        for sensor in sensors
    }
    return switch(
        sensor_type,
        {
            name: split(lit(joined_keys), "\n")
            for name, joined_keys in keys_by_type.items()
        },
    )


def bind_fields(
    record: Column, keys: Column, sensor_type: Column, sensors: Sequence[SensorType]
) -> Column:
    """Extract a marked record's values in schema order: by name from an object, by position from a list.

    Returns null unless the record is an object or a list whose length matches a current or legacy schema of its type.
    """

    def bind_by_position(values: Column) -> Column:
        bound_fields = when(size(values) == size(keys), values)
        for sensor in sensors:
            for width in sensor.former_widths:
                null_padding = array_repeat(
                    lit(None).cast("string"), len(sensor.measures) - width
                )
                padded_values = concat(
                    F.slice(values, 1, len(POINT_KEY) + width),
                    null_padding,
                    F.slice(values, -1, 1),
                )
                bound_fields = bound_fields.when(
                    (sensor_type == sensor.name)
                    & (size(values) == len(READING_KEY) + width),
                    padded_values,
                )
        return bound_fields

    bound_by_name = evaluate_once(
        js.parse_object(record),
        lambda field_map: transform(keys, lambda key: field_map[key]),
    )
    return when(js.is_object(record), bound_by_name).when(
        js.is_list(record), evaluate_once(js.elements(record), bind_by_position)
    )


def is_measure_index(index: Column, fields: Column) -> Column:
    """Check whether the field at ``index`` is a measure, i.e. lies between the identifiers and the timestamp."""
    return (index >= len(POINT_KEY)) & (index < size(fields) - 1)


def field_faults(fields: Column) -> Column:
    """Return the validation error for each bound field: 'missing_required', 'bad_measure', or null if valid."""
    return transform(
        fields,
        lambda value, index: when(
            is_measure_index(index, fields), when(~js.is_number(value), "bad_measure")
        ).when(value.isNull(), "missing_required"),
    )


def reading_from_fields(fields: Column) -> Column:
    """Build a reading struct from bound fields, or return null if any field is invalid."""
    measures = transform(
        F.slice(fields, len(POINT_KEY) + 1, size(fields) - len(READING_KEY)), js.number
    )
    required_fields = transform(
        array(fields[0], fields[1], element_at(fields, -1)),
        lambda value: coalesce(js.text(value), js.dumps(value)),
    )
    return when(
        forall(field_faults(fields), lambda error: error.isNull()),
        evaluate_once(
            required_fields,
            lambda values: _reading_struct(values[0], values[1], measures, values[2]),
        ),
    )


def readings_from_values(
    records: Column, sensor_type: Column, sensors: Sequence[SensorType]
) -> Column:
    """Convert an array of marked records to readings, or return null for an unknown sensor type."""

    def build_readings(keys: Column) -> Column:
        bound_records = transform(
            records, lambda record: bind_fields(record, keys, sensor_type, sensors)
        )
        return when(keys.isNotNull(), transform(bound_records, reading_from_fields))

    return evaluate_once(field_keys(sensor_type, sensors), build_readings)


def readings_from_structs(
    records: Column, sensor_type: Column, sensors: Sequence[SensorType]
) -> Column:
    """Convert an array of ``record_schema`` structs to readings, or return null for an unknown sensor type."""

    def build_reading(record: Column) -> Column:
        building_id, point_id, time_text = (record[name] for name in READING_KEY)
        values = {name: record[name] for name in get_distinct_measures(sensors)}
        measures_by_type = {
            sensor.name: array(*(values[name] for name in sensor.measures))
            for sensor in sensors
        }
        return when(
            building_id.isNotNull() & point_id.isNotNull() & time_text.isNotNull(),
            _reading_struct(
                building_id, point_id, switch(sensor_type, measures_by_type), time_text
            ),
        )

    return when(is_known_type(sensor_type, sensors), transform(records, build_reading))


def all_readings_valid(readings: Column) -> Column:
    """Check that the readings array is non-null and contains no invalid (null) readings."""
    return readings.isNotNull() & forall(readings, lambda reading: reading.isNotNull())


def explode_readings(validated_df: DataFrame, timezone: str = "Z") -> DataFrame:
    """Explode the accepted rows of a validated feed into one row per reading.

    Keeps the feed's columns and adds ``position``, the identifiers, ``measures``, ``time_text`` and
    ``recorded_at``. Timestamps without a UTC offset are interpreted in ``timezone``.
    """
    passthrough_cols = [
        name for name in validated_df.columns if name not in (*READING_KEY, "readings")
    ]
    return (
        validated_df.filter(col("reason").isNull())
        .select(*passthrough_cols, posexplode("readings").alias("position", "reading"))
        .select(*passthrough_cols, "position", "reading.*")
        .withColumn(TIME_COL, parse_time(col("time_text"), timezone))
    )


def select_sensor_readings(readings: DataFrame, sensor: SensorType) -> DataFrame:
    """Filter exploded readings to one sensor type and expand its measures into named columns."""
    measures = col("measures")
    measure_cols = {name: measures[index] for index, name in enumerate(sensor.measures)}
    return (
        readings.filter(col("sensor_type") == sensor.name)
        .withColumns(measure_cols)
        .drop("measures")
    )


def measure_columns(sensors: Sequence[SensorType] = SENSORS) -> list[Column]:
    """Return one column per measure of ``sensors``, null where a reading's sensor type lacks that measure."""
    sensor_type = col("sensor_type")
    measures = col("measures")

    def get_measure_by_type(name: str) -> dict[str, Column]:
        return {
            sensor.name: measures[sensor.measures.index(name)]
            for sensor in sensors
            if name in sensor.measures
        }

    return [
        switch(sensor_type, get_measure_by_type(name)).alias(name)
        for name in get_distinct_measures(sensors)
    ]


def union_by_type(tables: Mapping[SensorType, DataFrame]) -> DataFrame:
    """Union per-type tables by name, adding a leading ``sensor_type`` column and filling missing columns with null."""
    tagged_dfs = (
        df.select(lit(sensor.name).alias("sensor_type"), "*")
        for sensor, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def to_wide_readings(tables: Mapping[SensorType, DataFrame]) -> DataFrame:
    """Combine the readings of several sensor types into one wide table with a column per measure."""
    combined_df = union_by_type(tables)
    reading_cols = ["sensor_type", *POINT_KEY, *get_distinct_measures(tables), TIME_COL]
    return combined_df.select(
        *(name for name in combined_df.columns if name not in reading_cols),
        *reading_cols,
    )


def _reading_struct(
    building_id: Column, point_id: Column, measures: Column, time_text: Column
) -> Column:
    return named_struct(
        building_id=building_id,
        measurement_point_id=point_id,
        measures=measures,
        time_text=time_text,
    )
