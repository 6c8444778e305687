"""Decode message bodies into envelope fields (sensor type tag, building ID) and payload records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    schema_of_variant,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from wattloom.functions import json_values as js
from wattloom.functions.columns import named_struct, evaluate_once
from wattloom.operators.records import (
    all_readings_valid,
    readings_from_structs,
    readings_from_values,
    record_schema,
)
from wattloom.sensors import SENSORS, SensorType

_ENVELOPE_KEYS = {"tag": "sensor_type", "building": "building_id", "data": "data"}


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Uses a generator because the optimizer would inline a plain projection into every downstream filter.
    """
    return df.select("*", inline(array(struct)))


def might_have_tag(body: Column, sensor: SensorType) -> Column:
    """Build a cheap prefilter with no false negatives: the body contains the literal tag or a Unicode escape."""
    return body.contains(f'"{sensor.name}"') | body.contains(
        "\\u00" if sensor.name.isascii() else "\\u"
    )


def parse_envelope_fields(messages: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``body_kind`` and the marked JSON values ``tag``, ``building`` and ``data``."""
    return with_struct_fields(messages, _parse_body())


def payload_records(data: Column) -> Column:
    """Return a payload's marked records as an array, wrapping a non-list payload as a single record."""
    return when(js.is_list(data), js.elements(data)).when(data.isNotNull(), array(data))


def explode_records(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one row per raw record, with its ``position`` and the marked ``record``."""
    records = posexplode(payload_records(col("data"))).alias("position", "record")
    return (
        envelopes.withColumn("sensor_type", js.text(col("tag")))
        .select("*", records)
        .drop("data")
    )


def decode_envelopes(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Decode ``body`` and add the columns required by the ingestion rules.

    - ``body_kind``: 'object', 'other' or 'malformed'.
    - ``tag``, ``building``: the envelope's marked values; ``sensor_type`` is the tag as text.
    - ``data_kind``: 'list', 'object', 'scalar' or 'none'; ``data_is_blank``; ``record_count``.
    - ``readings``: one element per record, null for invalid records; the array is null for an unknown type.

    The fast path parses a message once, directly into typed values. Only messages that fail it
    fall back to level-by-level parsing, which identifies exactly how they deviate from the schema.
    """
    return with_struct_fields(messages, _decode_body(tuple(sensors))).withColumn(
        "sensor_type", js.text(col("tag"))
    )


@cache
def decoded_records(sensors: tuple[SensorType, ...] = SENSORS) -> Column:
    """Decode ``records``, an array of JSON strings, into readings of the row's ``sensor_type``."""
    json_records = col("records")
    sensor_type = col("sensor_type")
    schema = record_schema(sensors)
    structs = transform(
        json_records,
        lambda text: js.parse_single_value(text, schema, non_finite=False)[0],
    )
    marked_records = transform(
        json_records,
        lambda text: js.parse_single_value(js.mark_strings(text), StringType())[0],
    )
    fast_path = evaluate_once(
        readings_from_structs(structs, sensor_type, sensors),
        lambda readings: when(all_readings_valid(readings), readings),
    )
    return coalesce(
        fast_path, readings_from_values(marked_records, sensor_type, sensors)
    )


# These expressions take about a second to build, so each is cached per process.
@cache
def _decode_body(sensors: tuple[SensorType, ...]) -> Column:
    fallback = evaluate_once(
        _parse_body(), lambda envelope: _decode_fallback(envelope, sensors)
    )
    return coalesce(_decode_fast_path(col("body"), sensors), fallback)


@cache
def _parse_body() -> Column:
    body, schema = col("body"), StructType()
    for key in _ENVELOPE_KEYS.values():
        schema.add(js.STRING_MARKER + key, StringType())

    def extract_fields(envelope: Column) -> Column:
        is_json = js.parse_single_value(body, StringType()).isNotNull()
        body_kind = (
            when(envelope.isNotNull(), "object")
            .when(is_json, "other")
            .otherwise("malformed")
        )
        values = (
            envelope[js.STRING_MARKER + key].alias(name)
            for name, key in _ENVELOPE_KEYS.items()
        )
        return F.struct(body_kind.alias("body_kind"), *values)

    return evaluate_once(
        js.parse_single_value(js.mark_strings(body), schema)[0], extract_fields
    )


def _decode_fast_path(body: Column, sensors: Sequence[SensorType]) -> Column:
    """Decode an envelope of a known type whose records are valid objects with finite measures; else return null."""
    record_type = record_schema(sensors)

    def parse(data_type: DataType, data_kind: str) -> Column:
        schema = (
            StructType()
            .add("sensor_type", StringType())
            .add("building_id", VariantType())
            .add("data", data_type)
        )

        def normalise(envelope: Column) -> Column:
            data = envelope["data"] if data_kind == "list" else array(envelope["data"])
            tag = envelope["sensor_type"]
            building = envelope["building_id"]
            return named_struct(
                tag=tag, building=building, data_kind=lit(data_kind), data=data
            )

        return evaluate_once(
            js.parse_single_value(body, schema, non_finite=False)[0], normalise
        )

    def decode(envelope: Column) -> Column:
        building = envelope["building"]
        building_is_string_or_null = building.isNull() | schema_of_variant(
            building
        ).isin("STRING", "VOID")
        return evaluate_once(
            readings_from_structs(envelope["data"], envelope["tag"], sensors),
            lambda readings: when(
                all_readings_valid(readings) & building_is_string_or_null,
                named_struct(
                    body_kind=lit("object"),
                    tag=js.to_marked_string(envelope["tag"]),
                    building=js.to_marked_string(building.cast("string")),
                    data_kind=envelope["data_kind"],
                    data_is_blank=size(readings) == 0,
                    record_count=size(readings),
                    readings=readings,
                ),
            ),
        )

    # The payload shape check is a heuristic; a wrong guess only sends the message to the slower fallback.
    return evaluate_once(
        when(body.contains("["), parse(ArrayType(record_type), "list")).otherwise(
            parse(record_type, "object")
        ),
        decode,
    )


def _decode_fallback(envelope: Column, sensors: Sequence[SensorType]) -> Column:
    data = envelope["data"]
    return evaluate_once(
        payload_records(data),
        lambda records: named_struct(
            body_kind=envelope["body_kind"],
            tag=envelope["tag"],
            building=envelope["building"],
            data_kind=js.shape(data, if_null="none"),
            data_is_blank=js.is_blank(data),
            record_count=coalesce(array_size(records), lit(0)),
            readings=readings_from_values(records, js.text(envelope["tag"]), sensors),
        ),
    )
