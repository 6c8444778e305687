"""Power quality analytics for the electricity supply."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, substring, when

from wattloom.functions.columns import is_finite
from wattloom.functions.times import utc_day
from wattloom.operators.series import find_label_runs, samples_by_measure, slice_for
from wattloom.sensors import POINT_KEY, TIME_COL

_VOLTAGE_COLUMNS = ("r_v", "s_v", "t_v")
_CURRENT_COLUMNS = ("r_a", "s_a", "t_a")


def phase_imbalance(phase_cols: tuple[str, str, str]) -> Column:
    """Return the maximum absolute deviation of the three phases from their mean, as a fraction of that mean."""
    r, s, t = map(col, phase_cols)
    # Sum pairwise differences so that equal values give exactly zero.
    return greatest(
        F.abs((r - s) + (r - t)), F.abs((s - r) + (s - t)), F.abs((t - r) + (t - s))
    ) / (r + s + t)


def compute_three_phase_quality(
    gems: DataFrame, low_power_factor: float = 0.9
) -> DataFrame:
    """Compute phase imbalance and count low power factor readings per three-phase meter and day."""
    all_phases_live = reduce(
        and_,
        (
            is_finite(name) & (col(name) > 0)
            for name in _VOLTAGE_COLUMNS + _CURRENT_COLUMNS
        ),
    )
    return (
        gems.filter(col(TIME_COL).isNotNull() & all_phases_live)
        .distinct()
        .groupBy(*POINT_KEY, utc_day(TIME_COL).alias("day"))
        .agg(
            count("*").alias("readings"),
            avg(phase_imbalance(_VOLTAGE_COLUMNS)).alias("mean_voltage_imbalance"),
            F.max(phase_imbalance(_VOLTAGE_COLUMNS)).alias("max_voltage_imbalance"),
            avg(phase_imbalance(_CURRENT_COLUMNS)).alias("mean_current_imbalance"),
            count_if(
                is_finite("total_pf") & (col("total_pf") < low_power_factor)
            ).alias("low_pf_readings"),
        )
    )


def detect_voltage_excursions(
    gems: DataFrame, min_voltage: float = 198, max_voltage: float = 242
) -> DataFrame:
    """Detect dips and swells per phase as runs of samples outside the voltage limits (default 220 V +/- 10%)."""
    voltages = samples_by_measure(gems, _VOLTAGE_COLUMNS).withColumn(
        "phase", substring("measure", 1, 1)
    )
    value, kind = col("value"), col("label")
    label = (
        when(value < min_voltage, "dip")
        .when(value > max_voltage, "swell")
        .otherwise("normal")
    )
    return find_label_runs(
        voltages, [*POINT_KEY, "phase"], label, kind != "normal", slice_for(gems)
    ).select(
        *POINT_KEY,
        "phase",
        "started_at",
        kind.alias("kind"),
        "ended_at",
        "samples",
        when(kind == "dip", col("lowest")).otherwise(col("highest")).alias("worst_v"),
        col("next_at").alias("recovered_at"),
    )
