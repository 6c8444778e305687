"""A small synthetic dataset with frequent ties, boundary values and edge cases.

Timestamps lie on a coarse grid and values are drawn from short lists, so samples land exactly on
window boundaries and thresholds and tie with each other.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, at
from wattloom.sensors import SENSORS, SensorType
from wattloom.sources import schemas

POINTS = [
    ("B1", "P1"),
    ("B1", "P2"),
    ("b1", "P1"),
    ("B1 ", "P1"),
    ("별관", "1"),
    ('a/"b"', ""),
]
BOUNDARY_VALUES = {
    "_v": [197.9, 198, 220, 242, 242.1],
    "value": [-999, 0, 799, 800, 1000, 1001, 1500],
    "total_pf": [0.5, 0.9, 1],
}
WATER = SensorType("water", ("volume", "flow_rate"))


def generate_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)

    def random_timestamp(days: int):
        if rng.random() < 0.03:
            return rng.choice([None, at(days=-9000), at(days=-19800, microseconds=1)])
        return at(
            days=-days,
            minutes=30 * rng.randrange(48 * days),
            microseconds=rng.choice([0, 0, 0, 0, 1]),
        )

    def random_value(name: str, edge_cases: list):
        candidates = (
            BOUNDARY_VALUES.get(name)
            or BOUNDARY_VALUES.get(name[-2:])
            or [-1, 0, 1, 1, 1, 2.5, 2.5, 2.5, 2.5, 40]
        )
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.06
            else float(rng.choice(candidates))
        )

    def random_reading(sensor: SensorType, days: int, edge_cases: list) -> dict:
        building, point = rng.choices(POINTS, weights=[8, 4, 1, 1, 1, 1])[0]
        measures = {name: random_value(name, edge_cases) for name in sensor.measures}
        return {
            "building_id": building,
            "measurement_point_id": point,
            **measures,
            "recorded_at": random_timestamp(days),
        }

    def random_raw_record(sensor: SensorType, numeric_strings: list) -> dict:
        fields = random_reading(
            sensor, 3, [None, None, None, math.nan, *numeric_strings]
        )
        fields["recorded_at"] = (
            fields["recorded_at"].isoformat() if fields["recorded_at"] else "pending"
        )
        return {**fields, "building_id": None} if rng.random() < 0.02 else fields

    def random_tag_and_records(numeric_strings: list) -> tuple[str | None, list]:
        sensor = rng.choices([*SENSORS, WATER], weights=[5, 8, 3, 3, 1, 1])[0]
        tag = rng.choices([sensor.name, sensor.name.upper(), None], weights=[30, 1, 1])[
            0
        ]
        return tag, [
            random_raw_record(sensor, numeric_strings)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))
        ]

    def to_json_record(fields: dict) -> object:
        return list(fields.values()) if rng.random() < 0.1 else fields

    def random_body() -> str:
        tag, records = random_tag_and_records(["2.5"])
        data = (
            records[0]
            if len(records) == 1 and rng.random() < 0.5
            else list(map(to_json_record, records))
        )
        body = json.dumps(
            {
                "sensor_type": tag,
                "building_id": rng.choice(["B1", "B1", "B1", "X", "", 0]),
                "data": data,
            }
        )
        return body[:-1] if rng.random() < 0.03 else body

    messages = [
        (f"m{n}", at(days=-3, minutes=75 * rng.randrange(70)), random_body())
        for n in range(400)
    ]
    deliveries = []
    for receipt_id in range(650):
        message_id, sent_at, body = (
            messages[receipt_id]
            if receipt_id < len(messages)
            else rng.choice(messages[:90])
        )
        if rng.random() < 0.05:
            sent_at, body = rng.choice(messages)[1:]
        latency = timedelta(seconds=rng.choice([-5, 0, 1, 60, 61, 3600, 100_000]))
        deliveries.append(
            (
                receipt_id,
                message_id,
                rng.randrange(150),
                sent_at,
                sent_at + latency,
                body,
            )
        )
    rng.shuffle(deliveries)

    readings_by_sensor = {
        sensor: [
            random_reading(sensor, 5, [None, math.nan, math.inf, -math.inf])
            for _ in range(700)
        ]
        for sensor in SENSORS
    }
    for sensor, rows in readings_by_sensor.items():
        constant_reading = {
            "building_id": "B1",
            "measurement_point_id": "steady",
            **dict.fromkeys(sensor.measures, 2.5),
        }
        rows += rng.choices(rows, k=70) + [
            {**constant_reading, "recorded_at": at(hours=-hour)}
            for hour in range(150)
            if hour // 24 != 2
        ]
        rows.append({"building_id": "dark", "measurement_point_id": "P1"})
    batches = (random_tag_and_records(["2.5"]) for _ in range(120))
    envelopes = (random_tag_and_records([]) for _ in range(120))
    return {
        "queue_messages": deliveries,
        "relayed_messages": [
            (receipt_id, message_id, received_at, body if receipt_id % 4 else body[1:])
            for receipt_id, message_id, _, _, received_at, body in deliveries
        ],
        "direct_envelopes": [(n, random_body() if n else None) for n in range(120)],
        "decoded_envelopes": [
            (n, tag, rng.choice(["B1"] * 9 + [""]), records)
            for n, (tag, records) in enumerate(envelopes)
        ],
        "bulk_batches": [
            (n, tag, [json.dumps(to_json_record(r)) for r in records])
            for n, (tag, records) in enumerate(batches)
        ],
        "sensor_routes": [
            ("iaq", "air"),
            ("heat", "warmth"),
            ("gas", ""),
            ("test", None),
            ("water", "wet"),
        ],
        **{
            f"{sensor.name}_readings": rows
            for sensor, rows in readings_by_sensor.items()
        },
    }


def write(folder: Path, rows_by_table: dict[str, list]) -> Path:
    """Write every table of the dataset as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    table_schemas = {f"{sensor.name}_readings": sensor.schema for sensor in SENSORS}
    feeds = (
        "queue_messages",
        "relayed_messages",
        "direct_envelopes",
        "decoded_envelopes",
        "bulk_batches",
    )
    for name in (*feeds, "sensor_routes"):
        table_schemas[name] = getattr(schemas, name.upper())
    for name, schema in table_schemas.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return folder
