"""Tests for decoding and validation against a reference implementation built on Python's JSON parser."""

import json
import math
import re

import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as trial_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import at, make_envelope, make_queue_df, record, settings, table
from tests.comparison import assert_same_rows, collect_rows
from wattloom.audit import messages, records
from wattloom.functions.times import parse_time
from wattloom.operators.records import explode_readings
from wattloom.operators.verdicts import (
    validate_bulk_batches,
    validate_decoded_envelopes,
    validate_direct_envelopes,
    validate_queue_messages,
    queue_readings,
)
from wattloom.sensors import GAS, IAQ, SENSORS, SensorType
from wattloom.sources import schemas

SENSORS_BY_NAME = {sensor.name: sensor for sensor in SENSORS}
MALFORMED = object()
VALID_ENVELOPE = make_envelope("iaq", record(value=1.5))
VALID_RECORD = json.dumps(record(value=1.5))


def with_data(data: str, tag: str = '"iaq"', building: str = '"B"') -> str:
    return f'{{"sensor_type": {tag}, "building_id": {building}, "data": {data}}}'


def with_value(value: str) -> str:
    return VALID_RECORD.replace("1.5", value)


# These inputs are all synthetic, and most are intentionally invalid.
EDGE_CASE_RECORDS = [
    VALID_RECORD,
    "{}",
    "[]",
    "null",
    "17",
    "true",
    '"text"',
    '""',
    json.dumps(VALID_RECORD),
    "NaN",
    '" spaced "',
    *map(
        with_value,
        [
            "1",
            "-0.0",
            "1e3",
            "1E-400",
            "1e400",
            "123456789012345678901234567890",
            "null",
            "NaN",
        ],
    ),
    *map(
        with_value,
        [
            "Infinity",
            "-Infinity",
            '"NaN"',
            '"Infinity"',
            '"1.5"',
            '" 2e3 "',
            '""',
            '"n/a"',
            "true",
            "[1]",
            "{}",
        ],
    ),
    *map(
        with_value,
        [
            '"x", "value": 2',
            '2, "value": "x"',
            '2, "value": null',
            '2, "temp": "foreign"',
            '2, "VALUE": "x"',
        ],
    ),
    with_value('2, "note": {"value": "nested", "data": [1]}'),
    with_value('2, " value": "x", "": 0'),
    VALID_RECORD.replace('"value"', '"v\\u0061lue"'),
    VALID_RECORD.replace('"value": 1.5, ', ""),
    *(
        VALID_RECORD.replace('"P"', point)
        for point in [
            "7",
            "1.5",
            "false",
            '""',
            "null",
            '" P "',
            '"a\\"b\\\\"',
            '"\\u0022q\\u0022 r"',
        ]
    ),
    VALID_RECORD.replace('"P"', '"별관\\n\\ud83d\\ude00\\\\u0022"'),
    VALID_RECORD.replace('"P"', '"\\"NaN"'),
    json.dumps(record(time=None)),
    json.dumps(record(time=1709510400)),
    json.dumps(record(building=None)),
    '["B", "P", 1.5, "2024"]',
    '["B", 7, NaN, "x"]',
    '["B", "P", "1.5", "2024"]',
    '["B", "P", null, null]',
    '["B", "P", 1.5]',
    '["B", "P", 1.5, "2024", 0]',
    f"[{VALID_RECORD}]",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "ping",
    "204",
    "null",
    '"text"',
    "[]",
    "NaN",
    f"[{VALID_ENVELOPE}]",
    f" \n{VALID_ENVELOPE}\t",
    "\ufeff" + VALID_ENVELOPE,
    VALID_ENVELOPE[:-1],
    VALID_ENVELOPE[1:],
    VALID_ENVELOPE + VALID_ENVELOPE,
    f"{VALID_ENVELOPE},{VALID_ENVELOPE}",
    VALID_ENVELOPE + " x",
    VALID_ENVELOPE + "]",
    VALID_ENVELOPE + "]}",
    VALID_ENVELOPE + ",",
    VALID_ENVELOPE + ",null]}",
    VALID_ENVELOPE + '],"x":[1',
    *(
        f"{VALID_ENVELOPE},{last}]{suffix}"
        for last in ("null", "{}", '""')
        for suffix in (',"__end__":true} junk', "} junk", ',"x":[1')
    ),
    *(
        f'1],"{key}":[{prefix}{VALID_ENVELOPE}'
        for key in ("__value__", "list")
        for prefix in ("", "null,", "{},")
    ),
    VALID_ENVELOPE.replace('"', "'"),
    VALID_ENVELOPE.replace("1.5", "01"),
    VALID_ENVELOPE.replace("1.5", "1."),
    VALID_ENVELOPE.replace("1.5", "+1"),
    VALID_ENVELOPE.replace("1.5", "tru"),
    VALID_ENVELOPE.replace("1.5", "nan"),
    VALID_ENVELOPE.replace("}]", "},]"),
    VALID_ENVELOPE.replace("}]", "}}"),
    VALID_ENVELOPE.replace('"P"', '"P\n"'),
    VALID_ENVELOPE.replace('"P"', '"\\x"'),
    VALID_ENVELOPE.replace('"P"', '"P\\"'),
    VALID_ENVELOPE + " // note",
    VALID_ENVELOPE[:-1] + ', "extra": [tru]}',
    VALID_ENVELOPE[:-1] + ', "extra": {"a" 1}}',
]
EDGE_CASE_VALUES = [
    "null",
    '""',
    '"0"',
    "0",
    "0.0",
    "-0",
    "false",
    "true",
    '"false"',
    "[]",
    "{}",
    '"[]"',
    "[0]",
    '{"a": 1}',
    "7",
    '" "',
]
EDGE_CASE_BODIES = [
    *EDGE_CASE_TEXTS,
    "{}",
    '{"sensor_type": "iaq"}',
    f'{{"data": [{VALID_RECORD}]}}',
    f'{{"sensor_type": "iaq", "data": [{VALID_RECORD}]}}',
    VALID_ENVELOPE.replace("sensor_type", "Sensor_Type"),
    VALID_ENVELOPE[:-1] + ', "data": null}',
    VALID_ENVELOPE[:-1] + ', "sensor_type": "test"}',
    '{"data": 5, ' + VALID_ENVELOPE[1:],
    VALID_ENVELOPE[:-1] + ', "__end__": false, "__corrupt__": "x"}',
    with_data(json.dumps(f"[{VALID_RECORD}]")),
    *(
        with_data(f"[{VALID_RECORD}]", tag=tag)
        for tag in [
            *EDGE_CASE_VALUES,
            '"IAQ"',
            '"iaq "',
            '"water"',
            '"\\u0069aq"',
            '"gems"',
            '["iaq"]',
        ]
    ),
    *(
        with_data(f"[{VALID_RECORD}]", building=building)
        for building in EDGE_CASE_VALUES
    ),
    *map(with_data, EDGE_CASE_VALUES),
    *map(with_data, EDGE_CASE_RECORDS),
    *(with_data(f"[{VALID_RECORD}, {edge_case}]") for edge_case in EDGE_CASE_RECORDS),
]


def load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return MALFORMED


def as_text(value):
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )


def is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def reference_reading(raw, sensor):
    values = [raw.get(name) for name in sensor.fields] if isinstance(raw, dict) else raw
    if not isinstance(values, list) or len(values) != len(sensor.fields):
        return None
    building, point, *measures, recorded_at = values
    if None in (building, point, recorded_at) or not all(
        value is None or is_number(value) for value in measures
    ):
        return None
    doubles = [value if value is None else float(value) for value in measures]
    return as_text(building), as_text(point), *doubles, as_text(recorded_at)


def extract_payload(parsed):
    data = parsed.get("data")
    return data if isinstance(data, list) else [] if data is None else [data]


def lookup_sensor(parsed):
    tag = parsed.get("sensor_type") if isinstance(parsed, dict) else None
    return SENSORS_BY_NAME.get(tag) if isinstance(tag, str) else None


def reference_verdict(body, is_direct):
    """Return the rejection reason for a message body, or its readings if it is valid."""
    parsed = load(body)
    if not isinstance(parsed, dict):
        return (
            "not_text"
            if body is None
            else "malformed_json" if parsed is MALFORMED else "not_an_object"
        )
    tag, building, data = (
        parsed.get(key) for key in ("sensor_type", "building_id", "data")
    )
    if (
        not (tag and building and data)
        if is_direct
        else (tag is None or tag == "" or data is None)
    ):
        return "missing_field"
    if not lookup_sensor(parsed):
        return "unknown_type"
    readings = [
        reference_reading(raw, lookup_sensor(parsed)) for raw in extract_payload(parsed)
    ]
    return (
        "bad_record"
        if None in readings or (is_direct and not isinstance(data, list))
        else readings
    )


def assert_verdicts(validated_df, inputs, expected):
    actual = {
        row_id: reason
        or [
            (
                r["building_id"],
                r["measurement_point_id"],
                *r["measures"],
                r["time_text"],
            )
            for r in readings or []
        ]
        for row_id, reason, readings in collect_rows(
            validated_df.select(validated_df.columns[0], "reason", "readings")
        )
    }
    for row_id, (test_input, expected_result) in enumerate(zip(inputs, expected)):
        assert repr(actual[row_id]) == repr(expected_result), test_input


def check_both_rule_sets(spark, bodies):
    assert_verdicts(
        validate_queue_messages(make_queue_df(spark, bodies)),
        bodies,
        [reference_verdict(body, False) for body in bodies],
    )
    bodies = [*bodies, None]
    direct_df = table(spark, enumerate(bodies), schemas.DIRECT_ENVELOPES)
    assert_verdicts(
        validate_direct_envelopes(direct_df),
        bodies,
        [reference_verdict(body, True) for body in bodies],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_bodies_match_reference(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check_both_rule_sets(spark, EDGE_CASE_BODIES)


text_strategy = st.text(st.sampled_from('"\\ []{},:u02NaN\n\té별😀'), max_size=6)
scalar_strategy = (
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.sampled_from([0.5, math.nan, math.inf])
    | text_strategy
)
json_strategy = st.recursive(
    scalar_strategy,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(text_strategy, inner, max_size=3),
    max_leaves=4,
)
identifier_strategy = text_strategy | text_strategy | st.integers(0, 9) | st.none()
measures = st.floats() | st.floats() | st.none() | json_strategy
raw_record_strategy = st.fixed_dictionaries(
    dict.fromkeys(
        ("building_id", "measurement_point_id", "recorded_at"), identifier_strategy
    ),
    optional={"value": measures, "temp": measures},
) | st.tuples(
    identifier_strategy, identifier_strategy, measures, identifier_strategy
).map(
    list
)
envelope_strategy = st.fixed_dictionaries(
    {
        "sensor_type": st.sampled_from(["iaq", "iaq", "gas"]) | json_strategy,
        "data": st.lists(raw_record_strategy, max_size=3) | raw_record_strategy,
    },
    optional={"building_id": json_strategy, "extra": json_strategy},
)


@st.composite
def bodies(draw):
    text = json.dumps(
        draw(envelope_strategy),
        ensure_ascii=draw(st.booleans()),
        indent=draw(st.sampled_from([None, 1])),
    )
    index = draw(st.integers(0, len(text)))
    replacement = draw(st.sampled_from([None] * 8 + ["", '"', "\\", "]", "}", ","]))
    return (
        text
        if replacement is None or "\\ud" in text
        else text[:index] + replacement + text[index + 1 :]
    )


@trial_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(bodies(), min_size=40, max_size=40))
def test_generated_bodies_match_reference(spark, generated_bodies):
    check_both_rule_sets(spark, generated_bodies)


def test_bulk_batches_match_reference(spark):
    batches = [
        ("iaq", [VALID_RECORD, edge_case])
        for edge_case in [*EDGE_CASE_RECORDS, *EDGE_CASE_TEXTS, None]
    ]
    batches += [
        ("iaq", []),
        ("water", None),
        (None, []),
        (None, [VALID_RECORD]),
        ("IAQ", [VALID_RECORD]),
        ("gas", [VALID_RECORD] * 3),
    ]

    def expected_result(sensor_type, batch):
        if batch and sensor_type not in SENSORS_BY_NAME:
            return "unknown_type"
        readings = [
            reference_reading(load(text), SENSORS_BY_NAME[sensor_type])
            for text in batch or []
        ]
        return "bad_record" if None in readings else readings

    validated_df = validate_bulk_batches(
        table(
            spark,
            ((n, *batch) for n, batch in enumerate(batches)),
            schemas.BULK_BATCHES,
        )
    )
    assert_verdicts(
        validated_df, batches, [expected_result(*batch) for batch in batches]
    )


def test_decoded_envelopes_resolve_fields_by_name_and_allow_missing_measures(spark):
    fields = (
        "recorded_at string, temp int, measurement_point_id int, building_id string"
    )
    schema = (
        f"id long, sensor_type string, building_id string, data array<struct<{fields}>>"
    )
    valid = {
        "recorded_at": "t",
        "temp": 7,
        "measurement_point_id": 3,
        "building_id": "",
    }
    rows = [
        ("gas", "B", [valid]),
        ("gas", "", [valid]),
        ("gas", "B", []),
        (None, "B", [valid]),
        ("Gas", "B", [valid]),
        ("gas", "B", [valid, None]),
        ("gas", "B", [{**valid, "recorded_at": None}]),
        ("iaq", "B", [valid]),
    ]
    expected = [
        [("", "3", None, None, None, 7.0, "t")],
        *["missing_field"] * 3,
        "unknown_type",
        *["bad_record"] * 2,
        [("", "3", None, "t")],
    ]
    assert_verdicts(
        validate_decoded_envelopes(
            table(spark, ((n, *row) for n, row in enumerate(rows)), schema)
        ),
        rows,
        expected,
    )


def test_sensor_type_filter_matches_every_json_encoding_of_the_tag(spark):
    expected_df = explode_readings(
        validate_queue_messages(make_queue_df(spark, EDGE_CASE_BODIES))
    ).filter("sensor_type = 'iaq'")
    assert_same_rows(
        queue_readings(make_queue_df(spark, EDGE_CASE_BODIES), IAQ).select(
            "receipt_id"
        ),
        expected_df.select("receipt_id"),
    )


def iter_known_records():
    for receipt_id, parsed in enumerate(map(load, EDGE_CASE_BODIES)):
        if lookup_sensor(parsed):
            yield from (
                (receipt_id, position, lookup_sensor(parsed), raw)
                for position, raw in enumerate(extract_payload(parsed))
            )


def test_flatten_payloads_preserves_record_values(spark):
    def get_json_type(raw):
        return {dict: "object", list: "list", type(None): "null"}.get(
            type(raw), "scalar"
        )

    expected = [
        (
            receipt_id,
            position,
            sensor.name,
            get_json_type(raw),
            len(raw) if isinstance(raw, (dict, list)) else None,
            repr(raw),
        )
        for receipt_id, position, sensor, raw in iter_known_records()
    ]
    actual = collect_rows(
        records.flatten_payloads(make_queue_df(spark, EDGE_CASE_BODIES))
    )
    assert_same_rows(
        [
            (*row[:-1], repr(None if row[-1] is None else json.loads(row[-1])))
            for row in actual
        ],
        expected,
    )


def test_invalid_records_match_reference(spark):
    expected = [
        (receipt_id, position)
        for receipt_id, position, sensor, raw in iter_known_records()
        if not reference_reading(raw, sensor)
    ]
    assert_same_rows(
        records.find_invalid_records(make_queue_df(spark, EDGE_CASE_BODIES)).select(
            "receipt_id", "position"
        ),
        expected,
    )


def test_missing_field_takes_precedence_over_bad_measure(spark):
    body = make_envelope(
        "gas",
        record(time=None, pressure="x"),
        record(pressure="x", temp="y"),
        [1],
        record(),
    )
    invalid_df = records.find_invalid_records(make_queue_df(spark, [body])).select(
        "position", "reason", "field"
    )
    assert_same_rows(
        invalid_df,
        [
            (0, "missing_required", "recorded_at"),
            (1, "bad_measure", "pressure"),
            (2, "bad_shape", None),
        ],
    )


def test_model_violations_match_reference(spark):
    def get_violation(raw, name, sensor):
        value = raw.get(name)
        if name not in raw:
            return "missing"
        if name not in sensor.measures:
            return None if isinstance(value, str) else "not_a_string"
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r" *(NaN|Infinity|[\d.e]+) *", value
        )
        return (
            "not_a_number"
            if isinstance(value, (dict, list, str)) and not is_numeric_string
            else None
        )

    expected = []
    for receipt_id, position, sensor, raw in iter_known_records():
        violations = (
            {name: get_violation(raw, name, sensor) for name in sensor.fields}
            if isinstance(raw, dict)
            else {"*": "not_an_object"}
        )
        expected += [
            (receipt_id, position, name, sensor.name, violation)
            for name, violation in violations.items()
            if violation
        ]
    assert_same_rows(
        records.find_model_violations(make_queue_df(spark, EDGE_CASE_BODIES)), expected
    )


def test_schema_drift_counts_last_value_of_duplicate_keys(spark):
    counts = {}
    for parsed in map(load, EDGE_CASE_BODIES):
        if (
            isinstance(parsed, dict)
            and isinstance(parsed.get("sensor_type"), str)
            and parsed["sensor_type"]
        ):
            for key, value in (
                item
                for raw in extract_payload(parsed)
                if isinstance(raw, dict)
                for item in raw.items()
            ):
                type_counts = counts.setdefault(
                    (parsed["sensor_type"], key), [0, 0, 0, 0]
                )
                type_counts[
                    (
                        0
                        if value is None
                        else (
                            1
                            if is_number(value)
                            else 2 if isinstance(value, str) else 3
                        )
                    )
                ] += 1
    expected = [
        (
            tag,
            key,
            tag in SENSORS_BY_NAME and key in SENSORS_BY_NAME[tag].fields,
            sum(type_counts),
            *type_counts,
        )
        for (tag, key), type_counts in counts.items()
    ]
    assert_same_rows(
        records.detect_schema_drift(make_queue_df(spark, EDGE_CASE_BODIES)).drop(
            "first_sent_at", "last_sent_at"
        ),
        expected,
    )


def test_envelope_descriptions_match_reference(spark):
    def describe(parsed):
        if not isinstance(parsed, dict):
            return (
                "malformed" if parsed is MALFORMED else "other",
                None,
                None,
                None,
                None,
            )
        header_values = (
            None if isinstance(v, (dict, list, type(None))) else as_text(v)
            for v in map(parsed.get, ("sensor_type", "building_id"))
        )
        payload_type = {dict: "object", list: "list", type(None): "none"}.get(
            type(parsed.get("data")), "scalar"
        )
        return "object", *header_values, payload_type, len(extract_payload(parsed))

    expected = [
        (receipt_id, *describe(load(body)))
        for receipt_id, body in enumerate(EDGE_CASE_BODIES)
    ]
    assert_same_rows(
        messages.describe_envelopes(make_queue_df(spark, EDGE_CASE_BODIES)), expected
    )


def test_repair_readings_recovers_fixable_records(spark):
    bodies = [
        make_envelope(
            " IAQ ", record(value="-1.50"), record(building=None, value=2), building="E"
        ),
        make_envelope("iaq", record(value="1e3")),
        make_envelope("iaq", record(building=None), building=7),
        make_envelope("iaq", ["B", "P", "1.5", "2024"]),
        make_envelope("Iaq", ["B", "P", 3, "2024"]),
        make_envelope("\tiaq", record()),
        VALID_ENVELOPE,
    ]
    repaired_df = records.repair_readings(make_queue_df(spark, bodies)).select(
        "receipt_id", "position", "sensor_type", "building_id", "value"
    )
    assert_same_rows(
        repaired_df,
        [(0, 0, "iaq", "B", -1.5), (0, 1, "iaq", "E", 2.0), (4, 0, "iaq", "B", 3.0)],
    )


TIMESTAMP_CASES = {
    "2024-03-04": at(),
    " 2024-3-4 0:0:7 ": at(seconds=7),
    "2024-03-04T01": at(hours=1),
    "2024-03-04 01:02": at(minutes=62),
    "2024": at(days=-63),
    "2024-03": at(days=-3),
    "2024-03-04T09:00:00+09:00": at(),
    "2024-03-03T19:00:00.5-05:00": at(seconds=0.5),
    "2024-03-04T00:00:00.123456999Z": at(microseconds=123456),
    "2024-03-10T02:30:00": at(days=6, minutes=150),
    **dict.fromkeys(
        [
            "",
            "now",
            "epoch",
            "12:30:00",
            "202403",
            "20240304",
            "1709510400",
            "2024/03/04",
            "04.03.2024",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            "2024-02-30",
            "2024-03-04T24:00:00",
            "2024-03-04T",
            "2024-03-04T01:02Z",
            "2024-03-04T00:00:00 soon",
        ]
    ),
}


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_parse_time_is_independent_of_session_time_zone(spark, session_zone):
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        df = table(spark, ((text,) for text in TIMESTAMP_CASES), "text string")
        assert (
            dict(collect_rows(df.select("text", parse_time(col("text")))))
            == TIMESTAMP_CASES
        )


def test_parse_time_uses_given_time_zone_when_offset_is_missing(spark):
    df = table(
        spark,
        [("2024-03-04T09:00:00",), ("2024-03-04 09",), ("2024-03-04T00:00:00Z",)],
        "text string",
    )
    assert (
        collect_rows(df.select(parse_time(col("text"), "Asia/Seoul"))) == [(at(),)] * 3
    )


@pytest.mark.parametrize(
    "name, measures",
    [("7", ("a",)), ("x", ()), ("x", ("a", "a")), ("x", ("recorded_at",))],
)
def test_rejects_invalid_sensor_types(name, measures):
    with pytest.raises(ValueError):
        SensorType(name, measures)


def test_ingestion_plan_has_one_json_parsing_node_and_no_python_udf_or_shuffle(spark):
    plan = (
        queue_readings(make_queue_df(spark, [VALID_ENVELOPE]), GAS)
        .filter("temp > 0")
        ._jdf.queryExecution()
        .executedPlan()
    )
    nodes = plan.toString().splitlines()
    assert sum("from_json" in node for node in nodes) == 1
    assert not any("Exchange" in node or "Python" in node for node in nodes)
