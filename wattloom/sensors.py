"""Sensor type definitions and their record and table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BUILDING_COL = "building_id"
POINT_KEY = (BUILDING_COL, "measurement_point_id")
TYPED_POINT_KEY = ("sensor_type", *POINT_KEY)
TIME_COL = "recorded_at"
READING_KEY = (*POINT_KEY, TIME_COL)


@dataclass(frozen=True)
class SensorType:
    """A sensor type definition. To ingest a new type, declare it and assign it a destination.

    ``counters`` are the cumulative (monotonically increasing) measures, and ``signal`` is the primary
    measure of the sensor's instantaneous state. ``former_widths`` holds the measure counts of earlier
    schema versions, as recorded by ``extended``.
    """

    name: str
    measures: tuple[str, ...]
    counters: tuple[str, ...] = ()
    signal: str | None = None
    former_widths: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if not self.name[:1].isalpha() or self.name in ("true", "false"):
            raise ValueError(
                f"the name of a sensor type must be a word, not {self.name!r}"
            )
        if not self.measures or len(set(self.fields)) < len(self.fields):
            raise ValueError(f"{self.name} needs measures with names of their own")

    def extended(self, *measures: str) -> SensorType:
        """Return a copy with ``measures`` appended. Positional records that omit them remain valid."""
        widths = (*self.former_widths, len(self.measures))
        return replace(self, measures=(*self.measures, *measures), former_widths=widths)

    @property
    def fields(self) -> tuple[str, ...]:
        """The record's field names, in positional order."""
        return (*POINT_KEY, *self.measures, TIME_COL)

    @property
    def schema(self) -> StructType:
        """The schema of this type's table."""
        return StructType(
            [StructField(name, StringType()) for name in POINT_KEY]
            + [StructField(name, DoubleType()) for name in self.measures]
            + [StructField(TIME_COL, TimestampType())]
        )


# Type tags and measure names match what producers send. Measures are listed in positional record order.
GEMS = SensorType(
    "gems",
    (
        "wire",
        "total_a",
        "total_w",
        "total_pf",
        "r_v",
        "r_a",
        "r_w",
        "r_pf",
        "s_v",
        "s_a",
        "s_w",
        "s_pf",
        "t_v",
        "t_a",
        "t_w",
        "t_pf",
        "kwh_sum",
        "kwh_export_sum",
    ),
    counters=("kwh_sum", "kwh_export_sum"),
    signal="total_w",
)
IAQ = SensorType("iaq", ("value",), signal="value")
HEAT = SensorType(
    "heat",
    (
        "instant_flow",
        "instant_heat",
        "supply_temperature",
        "return_temperature",
        "cumulative_flow",
        "cumulative_heat",
    ),
    counters=("cumulative_flow", "cumulative_heat"),
    signal="instant_heat",
)
GAS = SensorType(
    "gas",
    ("cumulative_flow", "instant_flow", "pressure", "temp"),
    counters=("cumulative_flow",),
    signal="instant_flow",
)
TEST = SensorType("test", ("value",))

SENSORS = (GEMS, IAQ, HEAT, GAS, TEST)


def get_distinct_measures(sensors: Iterable[SensorType]) -> list[str]:
    """Return the distinct measure names across ``sensors``, in order of first appearance."""
    return list(
        dict.fromkeys(measure for sensor in sensors for measure in sensor.measures)
    )
