"""Record-level data quality reports for queue messages, and repairs for common formatting errors."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline_outer,
    json_array_length,
    json_object_keys,
    lit,
    map_contains_key,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
)

from wattloom.functions import json_values as js
from wattloom.functions.columns import named_struct, evaluate_once
from wattloom.functions.times import parse_time
from wattloom.operators.envelopes import (
    explode_records,
    parse_envelope_fields,
    payload_records,
    with_struct_fields,
)
from wattloom.operators.records import (
    all_readings_valid,
    bind_fields,
    explode_readings,
    field_faults,
    field_keys,
    is_known_type,
    is_measure_index,
    measure_columns,
    reading_from_fields,
)
from wattloom.operators.verdicts import validate_queue_messages
from wattloom.sensors import POINT_KEY, SENSORS, TIME_COL, SensorType

# Marker-prefixed strings that the record models accept as numbers, and the stricter form that is safe to repair.
_NUMERIC_STRING_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf(?:inity)?)\s*\z"
)
_QUOTED_DECIMAL_PATTERN = rf"^{js.STRING_MARKER}-?\d+(?:\.\d+)?\z"
_RECORD_ID_COLUMNS = ("receipt_id", "position")


def flatten_payloads(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Explode messages of known sensor types into one row per raw record, as unvalidated JSON text."""
    record = col("record")
    field_count = when(
        js.is_object(record), size(array_distinct(json_object_keys(record)))
    ).when(js.is_list(record), json_array_length(record))
    return _explode_known_records(messages, sensors).select(
        *_RECORD_ID_COLUMNS,
        "sensor_type",
        js.shape(record).alias("record_kind"),
        field_count.alias("field_count"),
        js.dumps(record).alias("record"),
    )


def find_invalid_records(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Return the records that cause their messages to fail validation, each with its first invalid field."""
    invalid_messages = (
        validate_queue_messages(messages, sensors)
        .filter(col("reason") == "bad_record")
        .select("receipt_id", "body")
    )
    keys = field_keys(col("sensor_type"), sensors)

    def build_error(field_errors: Column) -> Column:
        reason = (
            when(field_errors.isNull(), "bad_shape")
            .when(array_contains(field_errors, "missing_required"), "missing_required")
            .when(array_contains(field_errors, "bad_measure"), "bad_measure")
        )
        return named_struct(
            reason=reason,
            field=js.text(get(keys, array_position(field_errors, reason) - 1)),
        )

    error = evaluate_once(
        evaluate_once(
            bind_fields(col("record"), keys, col("sensor_type"), sensors), field_faults
        ),
        build_error,
    )
    validated = with_struct_fields(
        _explode_known_records(invalid_messages, sensors), error
    )
    return validated.filter(col("reason").isNotNull()).select(
        *_RECORD_ID_COLUMNS, "sensor_type", "reason", "field"
    )


def find_model_violations(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Return violations of the declared record models, one row per record and field.

    The models differ from ingestion validation: every key must be present and identifiers must be
    JSON strings, but numbers may be quoted.
    """
    record = col("record")
    keys = field_keys(col("sensor_type"), sensors)

    def extract_fields(field_map: Column) -> Column:
        def build_field(key: Column, index: Column) -> Column:
            is_absent = ~map_contains_key(field_map, key)
            is_measure = is_measure_index(index, col("keys"))
            return named_struct(
                key=key,
                value=field_map[key],
                is_absent=is_absent,
                is_measure=is_measure,
            )

        return transform("keys", build_field)

    # A non-object record has no fields, so inline_outer emits a single row of nulls for it.
    fields = inline_outer(
        when(
            js.is_object(record), evaluate_once(js.parse_object(record), extract_fields)
        )
    )
    value = col("value")
    is_absent = col("is_absent")
    is_non_numeric = (
        js.is_object(value)
        | js.is_list(value)
        | (js.is_string(value) & ~value.rlike(_NUMERIC_STRING_PATTERN))
    )
    violation = (
        when(is_absent.isNull(), "not_an_object")
        .when(is_absent, "missing")
        .when(col("is_measure"), when(is_non_numeric, "not_a_number"))
        .when(value.isNull() | ~js.is_string(value), "not_a_string")
    )
    records = _explode_known_records(messages, sensors).withColumn("keys", keys)
    invalid_fields = records.select(*_RECORD_ID_COLUMNS, "sensor_type", fields).filter(
        violation.isNotNull()
    )
    field_name = coalesce(js.text(col("key")), lit("*"))
    return invalid_fields.select(
        *_RECORD_ID_COLUMNS,
        field_name.alias("field"),
        "sensor_type",
        violation.alias("violation"),
    )


def detect_schema_drift(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Profile the record keys and value types observed under each sensor type tag, including undeclared ones."""
    tag = col("tag")
    record = col("record")
    value = col("value")
    tagged_envelopes = parse_envelope_fields(messages).filter(
        js.is_string(tag) & (tag != js.STRING_MARKER)
    )
    fields = (
        explode_records(tagged_envelopes)
        .filter(js.is_object(record))
        .select("sensor_type", "sent_at", explode(js.parse_object(record)))
    )
    field_stats = fields.groupBy("sensor_type", "key").agg(
        count("*").alias("records"),
        count_if(value.isNull()).alias("nulls"),
        count_if(js.is_number(value)).alias("numbers"),
        count_if(js.is_string(value)).alias("strings"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    is_declared = coalesce(
        array_contains(field_keys(col("sensor_type"), sensors), col("key")), lit(False)
    )
    other_count = col("records") - col("nulls") - col("numbers") - col("strings")
    return field_stats.select(
        "sensor_type",
        js.text(col("key")).alias("field"),
        is_declared.alias("declared"),
        "records",
        "nulls",
        "numbers",
        "strings",
        other_count.alias("others"),
        "first_sent_at",
        "last_sent_at",
    )


def profile_timestamp_strings(messages: DataFrame) -> DataFrame:
    """Return each distinct timestamp string in valid deliveries, with its parsed value and record count."""
    valid_messages = validate_queue_messages(messages).filter(col("reason").isNull())
    string_counts = (
        valid_messages.select(explode("readings.time_text").alias("time_text"))
        .groupBy("time_text")
        .count()
    )
    return string_counts.select(
        "time_text",
        parse_time(col("time_text")).alias(TIME_COL),
        col("count").alias("records"),
    )


def repair_readings(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Return the readings of invalid deliveries that pass validation after three safe repairs.

    The tag is trimmed and lowercased, quoted plain decimals are converted to numbers, and a missing
    building ID is filled from the envelope. Positional records are left unchanged.
    """
    invalid_messages = validate_queue_messages(messages, sensors).filter(
        col("reason").isin("unknown_type", "bad_record")
    )
    normalized_tag = translate(
        trim(js.text(col("tag"))), string.ascii_uppercase, string.ascii_lowercase
    )
    envelopes = parse_envelope_fields(
        invalid_messages.select("receipt_id", "body")
    ).withColumn("sensor_type", normalized_tag)
    keys = field_keys(col("sensor_type"), sensors)
    building = col("building")
    fallback_building = when(
        js.is_string(building) & (building != js.STRING_MARKER), building
    )

    def repair_field(value: Column, index: Column) -> Column:
        is_quoted_decimal = is_measure_index(index, keys) & value.rlike(
            _QUOTED_DECIMAL_PATTERN
        )
        return (
            when(index == 0, coalesce(value, fallback_building))
            .when(is_quoted_decimal, js.text(value))
            .otherwise(value)
        )

    def parse_reading(record: Column) -> Column:
        fields = bind_fields(record, keys, col("sensor_type"), sensors)
        return evaluate_once(
            when(js.is_object(record), transform(fields, repair_field)).otherwise(
                fields
            ),
            reading_from_fields,
        )

    readings = transform(payload_records(col("data")), parse_reading).alias("readings")
    repaired = with_struct_fields(
        envelopes.filter(is_known_type(col("sensor_type"), sensors)), struct(readings)
    )
    validated = repaired.withColumn(
        "reason", when(~all_readings_valid(col("readings")), "bad_record")
    )
    return explode_readings(validated).select(
        *_RECORD_ID_COLUMNS,
        "sensor_type",
        *POINT_KEY,
        *measure_columns(sensors),
        TIME_COL,
    )


def _explode_known_records(
    messages: DataFrame, sensors: Sequence[SensorType]
) -> DataFrame:
    return explode_records(
        parse_envelope_fields(messages).filter(
            is_known_type(js.text(col("tag")), sensors)
        )
    )
