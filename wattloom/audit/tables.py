"""Profiling and reconciliation reports for stored tables. ``tables`` maps each sensor type to its DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    xxhash64,
)

from wattloom.functions.columns import finite_or_null, is_finite, switch
from wattloom.functions.times import utc_day
from wattloom.operators.records import explode_readings, union_by_type
from wattloom.operators.skew import (
    SALT,
    replicate_for_salts,
    find_hot_keys,
    salt_rows,
    repartition_by_row_count,
    key_sizes,
    filter_to_matching_days,
    bloom_prefilter,
)
from wattloom.operators.verdicts import validate_queue_messages
from wattloom.sensors import BUILDING_COL, POINT_KEY, READING_KEY, TIME_COL, SensorType
from wattloom.session import materialize

SensorTables = Mapping[SensorType, DataFrame]

_KEY_COLUMNS = ("sensor_type", *READING_KEY)
# 2^14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def unpivot_measures(tables: SensorTables, keep_nulls: bool = False) -> DataFrame:
    """Unpivot measures into ``measure`` and ``value`` rows, for tools that don't know the per-type schemas."""
    unpivoted = {
        s: df.unpivot(list(READING_KEY), list(s.measures), "measure", "value")
        for s, df in tables.items()
    }
    values = union_by_type(unpivoted)
    return values if keep_nulls else values.filter(col("value").isNotNull())


def profile_measures(tables: SensorTables) -> DataFrame:
    """Return null counts and finite-value summary statistics for every measure, including those of empty tables."""
    value = col("value")
    is_data_row = col("is_real")
    values = unpivot_measures(tables, keep_nulls=True).select(
        "sensor_type", "measure", "value", lit(True).alias("is_real")
    )
    measure_keys = [
        struct(lit(s.name).alias("sensor_type"), lit(m).alias("measure"))
        for s in tables
        for m in s.measures
    ]
    placeholders = values.sparkSession.range(1, numPartitions=1).select(
        inline(array(*measure_keys))
    )
    return (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("sensor_type", "measure")
        .agg(
            count(is_data_row).alias("row_count"),
            count_if(is_data_row & value.isNull()).alias("nulls"),
            count_if(~is_finite(value)).alias("non_finite"),
            count_if(value == 0).alias("zeros"),
            F.min(finite_or_null(value)).alias("min_value"),
            F.max(finite_or_null(value)).alias("max_value"),
            avg(finite_or_null(value)).alias("mean_value"),
            stddev_pop(finite_or_null(value)).alias("stddev_value"),
        )
    )


def find_conflicting_readings(tables: SensorTables) -> DataFrame:
    """Return the timestamps at which a point has conflicting rows, with the names of the measures that differ.

    Keys are counted first, so measures are shuffled and compared only for the few duplicate keys.
    """
    readings = _with_measure_array(tables).filter(col(TIME_COL).isNotNull())
    value = col("value")
    duplicate_keys = materialize(
        key_sizes(readings, _KEY_COLUMNS, above=1), "repeated-keys"
    )
    hot_keys = find_hot_keys(duplicate_keys)
    salted_key = [*_KEY_COLUMNS, SALT]
    candidates = salt_rows(
        bloom_prefilter(readings, duplicate_keys, _KEY_COLUMNS),
        _KEY_COLUMNS,
        [],
        hot_keys,
    )
    candidates = repartition_by_row_count(candidates, salted_key, readings.count())
    # Spark would push a semi join below the repartition. Salted keys are unique on the right, so an inner join can't fan out.
    duplicates = candidates.join(
        replicate_for_salts(duplicate_keys, _KEY_COLUMNS, hot_keys), salted_key
    )
    versions = duplicates.groupBy(*_KEY_COLUMNS, "measures").agg(
        count("*").alias("copies")
    )

    values = versions.select(
        *_KEY_COLUMNS, "copies", posexplode("measures").alias("index", "value")
    )
    has_conflict = count(value).between(1, count("*") - 1) | (
        F.min(value) != F.max(value)
    )
    by_measure = values.groupBy(*_KEY_COLUMNS, "index").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        has_conflict.alias("differs"),
    )
    measure_names = switch(
        col("sensor_type"), {s.name: lit(list(s.measures)) for s in tables}
    )
    conflicting_names = sort_array(
        collect_list(struct("index", measure_names[col("index")].alias("name")))
    )["name"]
    return (
        by_measure.filter("differs")
        .groupBy(*_KEY_COLUMNS, "row_count", "versions")
        .agg(array_join(conflicting_names, ",").alias("measures"))
    )


def reconcile(messages: DataFrame, tables: SensorTables) -> DataFrame:
    """Count queued readings that match, differ from or are missing from the tables, per sensor type and building.

    The stored tables are filtered to the days present in the queue before comparing.
    """
    queued = explode_readings(validate_queue_messages(messages, list(tables))).filter(
        col(TIME_COL).isNotNull()
    )
    queued = materialize(queued.select(*_KEY_COLUMNS, "measures"), "queued")
    stored = filter_to_matching_days(_with_measure_array(tables), queued)
    combined = queued.withColumn("is_queued", lit(True)).unionByName(
        stored.withColumn("is_queued", lit(False))
    )

    is_queued = col("is_queued")
    is_stored = col("is_stored")
    is_equal = col("is_equal")
    versions = combined.groupBy(*_KEY_COLUMNS, "measures").agg(
        bool_or(is_queued).alias("is_queued"), bool_or(~is_queued).alias("is_stored")
    )
    key_status = versions.groupBy(*_KEY_COLUMNS).agg(
        bool_or(is_queued).alias("is_queued"),
        bool_or(is_stored).alias("is_stored"),
        bool_and(is_stored).alias("is_equal"),
    )
    return (
        key_status.filter(is_queued)
        .groupBy("sensor_type", BUILDING_COL)
        .agg(
            count("*").alias("queued_keys"),
            count_if(is_equal).alias("matched"),
            count_if(is_stored & ~is_equal).alias("different"),
            count_if(~is_stored).alias("missing"),
        )
    )


def build_daily_sketches(tables: SensorTables) -> DataFrame:
    """Return the row count and HyperLogLog sketches of point and reading keys, per sensor type and day."""
    readings = union_by_type(
        {sensor: df.select(*READING_KEY) for sensor, df in tables.items()}
    )
    return (
        readings.filter(col(TIME_COL).isNotNull())
        .groupBy("sensor_type", utc_day(TIME_COL).alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*POINT_KEY), _HLL_LG_CONFIG_K).alias("points"),
            hll_sketch_agg(xxhash64(*READING_KEY), _HLL_LG_CONFIG_K).alias("readings"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct points and readings per sensor type and day from the output of ``build_daily_sketches``.

    Rows with a null ``day`` hold the rollup across all input days.
    """
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("points", "readings")
    )
    grouped = sketches.groupingSets(
        [["sensor_type", "day"], ["sensor_type"]], "sensor_type", "day"
    )
    return grouped.agg(F.sum("row_count").alias("row_count"), *estimates)


def _with_measure_array(tables: SensorTables) -> DataFrame:
    array_tables = {
        s: df.select(*READING_KEY, array(*s.measures).alias("measures"))
        for s, df in tables.items()
    }
    return union_by_type(array_tables)
