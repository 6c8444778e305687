"""Validation rules that accept or reject the rows of each feed.

Every ``validate_*`` function is a plain transformation that works on batch and streaming DataFrames. It
keeps the feed's columns and adds ``sensor_type``, ``building_id`` (from the envelope), ``record_count``,
``readings`` and ``reason``, which is null for an accepted row and otherwise names the first failed rule.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    length,
    lit,
    struct,
    transform,
    when,
)

from wattloom.functions import json_values as js
from wattloom.operators.envelopes import (
    decode_envelopes,
    decoded_records,
    might_have_tag,
    with_struct_fields,
)
from wattloom.operators.records import (
    all_readings_valid,
    explode_readings,
    is_known_type,
    select_sensor_readings,
    readings_from_structs,
    record_schema,
)
from wattloom.sensors import BUILDING_COL, SENSORS, SensorType


def validate_queue_messages(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Validate queue messages, which need a known tag and a valid record or list of records. The list may be empty."""
    tag = col("tag")
    reason = _body_rejection_reason().when(
        tag.isNull() | (tag == js.STRING_MARKER) | (col("data_kind") == "none"),
        "missing_field",
    )
    return _validate_bodies(
        messages, _content_rejection_reason(reason, sensors), sensors
    )


def validate_direct_envelopes(
    envelopes: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Validate JSON text envelopes, which need a known tag, a building and a non-empty list of valid records."""
    reason = _body_rejection_reason().when(lacks_envelope_field(), "missing_field")
    reason = _content_rejection_reason(reason, sensors).when(
        col("data_kind") != "list", "bad_record"
    )
    return _validate_bodies(envelopes, reason, sensors)


def validate_decoded_envelopes(
    envelopes: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Validate envelopes whose ``data`` is already an array of structs, using the same rules as for text envelopes.

    Struct fields are resolved by name; missing fields are null.
    """
    data = col("data")
    sensor_type = col("sensor_type")
    actual_schema = envelopes.schema["data"].dataType.elementType
    expected_schema = record_schema(sensors)

    def conform_to_schema(record: Column) -> Column:
        fields = (
            (record[f.name] if f.name in actual_schema.names else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in expected_schema
        )
        return struct(*fields)

    records = (
        data
        if actual_schema.simpleString() == expected_schema.simpleString()
        else transform(data, conform_to_schema)
    )
    is_blank = [
        coalesce(length(name), lit(0)) == 0 for name in ("sensor_type", BUILDING_COL)
    ]
    reason = when(
        is_blank[0] | is_blank[1] | (col("record_count") == 0), "missing_field"
    )
    decoded_df = with_struct_fields(
        envelopes,
        _readings_with_record_count(
            data, readings_from_structs(records, sensor_type, sensors)
        ),
    )
    return decoded_df.withColumn("reason", _content_rejection_reason(reason, sensors))


def validate_bulk_batches(
    batches: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Validate batches of raw JSON ``records`` of one ``sensor_type``. An empty batch passes regardless of its type."""
    decoded_df = with_struct_fields(
        batches,
        _readings_with_record_count(col("records"), decoded_records(tuple(sensors))),
    )
    reason = _content_rejection_reason(
        when(col("record_count") == 0, lit(None)), sensors
    )
    return decoded_df.withColumns(
        {BUILDING_COL: lit(None).cast("string"), "reason": reason}
    )


def lacks_envelope_field() -> Column:
    """Return whether the tag, building or payload of a decoded envelope is missing or blank."""
    return js.is_blank(col("tag")) | js.is_blank(col("building")) | col("data_is_blank")


def reject_unrouted(
    validated_df: DataFrame, routed_types: Collection[str]
) -> DataFrame:
    """Reject otherwise valid rows that contain records but have no destination for their sensor type."""
    is_unrouted = (col("record_count") > 0) & ~col("sensor_type").isin(
        list(routed_types)
    )
    return validated_df.withColumn(
        "reason", coalesce("reason", when(is_unrouted, "unrouted"))
    )


def error_class(reason: Column) -> Column:
    """Classify a rejection reason by who must act on it: the sender ('input'), the caller ('usage')
    or the table owner ('analysis'). Any other reason needs investigation ('unexpected').
    """
    return (
        when(reason == "malformed_json", "input")
        .when(reason.isin("not_text", "missing_field"), "usage")
        .when(reason == "sink_analysis", "analysis")
        .when(reason.isNotNull(), "unexpected")
    )


def queue_readings(messages: DataFrame, sensor: SensorType) -> DataFrame:
    """Return typed readings from one sensor type's valid messages. A prefilter avoids parsing most other bodies."""
    candidates = messages.filter(might_have_tag(col("body"), sensor))
    return select_sensor_readings(
        explode_readings(validate_queue_messages(candidates, [sensor])), sensor
    )


def _validate_bodies(
    df: DataFrame, reason: Column, sensors: Sequence[SensorType]
) -> DataFrame:
    building = js.text(col("building")).alias(BUILDING_COL)
    return decode_envelopes(df, sensors).select(
        *df.columns,
        "sensor_type",
        building,
        "record_count",
        "readings",
        reason.alias("reason"),
    )


def _body_rejection_reason() -> Column:
    body_kind = col("body_kind")
    return (
        when(col("body").isNull(), "not_text")
        .when(body_kind == "malformed", "malformed_json")
        .when(body_kind == "other", "not_an_object")
    )


def _content_rejection_reason(
    prior_checks: Column, sensors: Sequence[SensorType]
) -> Column:
    is_known = is_known_type(col("sensor_type"), sensors)
    return prior_checks.when(~is_known, "unknown_type").when(
        ~all_readings_valid(col("readings")), "bad_record"
    )


def _readings_with_record_count(records: Column, readings: Column) -> Column:
    return struct(
        coalesce(array_size(records), lit(0)).alias("record_count"),
        readings.alias("readings"),
    )
