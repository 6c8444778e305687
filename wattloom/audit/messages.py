"""Message-level audit reports on envelope contents, routing and repeated failures."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    sha2,
    unhex,
    when,
    xxhash64,
)

from wattloom.functions import json_values as js
from wattloom.functions.columns import switch
from wattloom.functions.times import SECOND, hour_start, micros_between, utc_day
from wattloom.operators.envelopes import decode_envelopes
from wattloom.operators.records import all_readings_valid, is_known_type
from wattloom.operators.skew import salted_join, top_per_key
from wattloom.operators.verdicts import (
    error_class,
    reject_unrouted,
    validate_direct_envelopes,
    validate_queue_messages,
    lacks_envelope_field,
)
from wattloom.sensors import BUILDING_COL, POINT_KEY, SENSORS, SensorType
from wattloom.session import materialize


def describe_envelopes(messages: DataFrame) -> DataFrame:
    """Extract envelope metadata from each message body, regardless of sensor type and without validating it."""
    is_object = col("body_kind") == "object"
    return decode_envelopes(messages).select(
        "receipt_id",
        "body_kind",
        "sensor_type",
        js.text(col("building")).alias(BUILDING_COL),
        when(is_object, col("data_kind")).alias("data_kind"),
        when(is_object, col("record_count").cast("long")).alias("record_count"),
    )


def find_incomplete_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return direct envelopes with a missing or blank required field, with a flag for each of the three fields."""
    flags = {
        "lacks_sensor_type": js.is_blank(col("tag")),
        "lacks_building_id": js.is_blank(col("building")),
        "lacks_data": col("data_is_blank"),
    }
    incomplete = decode_envelopes(envelopes).filter(
        (col("body_kind") == "object") & lacks_envelope_field()
    )
    return incomplete.select(
        "envelope_id", *(flag.alias(name) for name, flag in flags.items())
    )


def summarize_hourly_traffic(
    messages: DataFrame, sensors: Sequence[SensorType] = SENSORS
) -> DataFrame:
    """Count deliveries and readings per hour of receipt and known sensor type, treating each group as one append.

    This shows how the trigger interval affects file sizes. Appends with no readings are skipped.
    """
    is_valid = col("reason").isNull()
    known_type_messages = validate_queue_messages(messages, sensors).filter(
        is_known_type(col("sensor_type"), sensors)
    )
    hourly_counts = known_type_messages.groupBy(
        hour_start("received_at").alias("hour_start"), "sensor_type"
    ).agg(
        count("*").alias("deliveries"),
        count_if(is_valid).alias("sound"),
        F.sum(when(is_valid, col("record_count")).otherwise(0)).alias("readings"),
    )
    return hourly_counts.withColumn("needs_write", col("readings") > 0)


def summarize_traffic_by_route(
    messages: DataFrame,
    routes: Mapping[str, str],
    sensors: Sequence[SensorType] = SENSORS,
) -> DataFrame:
    """Summarize traffic per sensor type and classify each type as routed, unrouted or unknown."""
    sensor_type = col("sensor_type")
    is_known = is_known_type(sensor_type, sensors)
    route = when(
        is_known,
        switch(
            sensor_type, {name: lit(table) for name, table in routes.items() if table}
        ),
    ).cast("string")
    status = (
        when(~is_known, "unknown_type")
        .when(route.isNull(), "unrouted")
        .otherwise("routed")
    )
    envelopes = decode_envelopes(messages, sensors).filter(col("body_kind") == "object")
    totals = envelopes.groupBy("sensor_type").agg(
        count("*").alias("deliveries"),
        count_distinct("message_id").alias("messages"),
        F.sum("record_count").alias("records"),
    )
    return totals.select(
        "sensor_type",
        status.alias("status"),
        route.alias("table_name"),
        "deliveries",
        "messages",
        "records",
    )


def find_rejected_envelopes(
    envelopes: DataFrame, routed_types: Collection[str]
) -> DataFrame:
    """Return the direct envelopes that ingestion would reject, with the reason and error class."""
    reason = col("reason")
    rejected = reject_unrouted(
        validate_direct_envelopes(envelopes), routed_types
    ).filter(reason.isNotNull())
    return rejected.select(
        "envelope_id",
        error_class(reason).alias("error_class"),
        "reason",
        "sensor_type",
        BUILDING_COL,
    )


def find_building_mismatches(messages: DataFrame) -> DataFrame:
    """Count readings whose building ID differs from the one in their envelope."""
    envelope_building_id = js.text(col("building"))
    valid_envelopes = decode_envelopes(messages).filter(
        all_readings_valid(col("readings"))
        & js.is_string(col("building"))
        & (envelope_building_id != "")
    )
    readings = valid_envelopes.select(
        "message_id",
        "sensor_type",
        envelope_building_id.alias("envelope_building_id"),
        inline("readings"),
    )
    return (
        readings.filter(col(BUILDING_COL) != col("envelope_building_id"))
        .groupBy(
            "sensor_type",
            "envelope_building_id",
            col(BUILDING_COL).alias("record_building_id"),
        )
        .agg(
            count("*").alias("readings"),
            count_distinct("message_id").alias("messages"),
            count_distinct(POINT_KEY[1]).alias("points"),
        )
    )


def find_poison_messages(messages: DataFrame, min_deliveries: int = 3) -> DataFrame:
    """Return messages that were delivered at least ``min_deliveries`` times and never passed validation.

    Deliveries are counted first so that only the bodies of the few candidates need to be parsed.
    """
    delivery_stats = messages.groupBy("message_id").agg(
        count("*").alias("deliveries"),
        count_distinct("poll_id").alias("polls"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    candidates = materialize(
        delivery_stats.filter(col("deliveries") >= min_deliveries), "suspects"
    )
    distinct_bodies = (
        salted_join(
            messages,
            candidates.select("message_id"),
            ["message_id"],
            ["receipt_id"],
            "left_semi",
        )
        .groupBy("message_id", "body")
        .agg(F.min("receipt_id").alias("receipt_id"))
    )
    never_valid = (
        validate_queue_messages(distinct_bodies)
        .groupBy("message_id")
        .agg(
            bool_or(col("reason").isNull()).alias("was_sound"),
            min_by("body", "receipt_id").alias("body"),
        )
        .filter(~col("was_sound"))
    )
    poison_messages = candidates.join(never_valid, "message_id").select(
        *candidates.columns, "body", _body_hash()
    )
    poison_messages = materialize(poison_messages, "poison")
    hashed_deliveries = messages.select("receipt_id", "message_id", _body_hash())
    same_body_deliveries = salted_join(
        hashed_deliveries,
        poison_messages.select("digest").distinct(),
        ["digest"],
        ["receipt_id"],
        "left_semi",
    )
    same_body_counts = same_body_deliveries.groupBy("digest").agg(
        count_distinct("message_id").alias("same_body_messages")
    )
    return poison_messages.join(same_body_counts, "digest").drop("digest")


def summarize_redeliveries(messages: DataFrame) -> DataFrame:
    """Count the duplicate rows caused by queue redeliveries, per sensor type and day of first receipt.

    ``repeated_rows`` is the number of rows that ``consume_queue`` writes but ``consume_queue_once`` would skip.
    """
    valid_messages = validate_queue_messages(messages).filter(col("reason").isNull())
    distinct_messages = valid_messages.groupBy(
        "message_id", _body_hash(), "sensor_type", "record_count"
    ).agg(
        (count("*") - 1).alias("repeats"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return distinct_messages.groupBy(
        "sensor_type", utc_day("first_at").alias("day")
    ).agg(
        count("*").alias("messages"),
        F.sum("repeats").alias("redeliveries"),
        F.sum("record_count").alias("first_rows"),
        F.sum(col("record_count") * col("repeats")).alias("repeated_rows"),
        (F.max(micros_between("first_at", "last_at")) / SECOND).alias(
            "longest_repeat_seconds"
        ),
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.025) -> DataFrame:
    """Return the buildings that account for at least ``min_share`` of all readings.

    The counts are exact. Each task emits one partial count per building, which scales better than
    merging every task's sketch on a single node.
    """
    valid_messages = validate_queue_messages(messages).filter(col("reason").isNull())
    building_ids = valid_messages.select(
        explode(col("readings")[BUILDING_COL]).alias(BUILDING_COL)
    )
    counts = materialize(
        building_ids.groupBy(BUILDING_COL).agg(count("*").alias("approx_readings")),
        "building-counts",
    )
    total = counts.agg(F.sum("approx_readings")).first()[0] or 0
    heavy_hitters = counts.filter(col("approx_readings") >= min_share * total)
    return heavy_hitters.withColumn("total_readings", lit(total).cast("long"))


def sample_by_stratum(
    messages: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a deterministic stratified sample of up to ``sample_size`` deliveries per sensor type.

    Invalid deliveries form a separate ``held`` stratum. Sampling uses IDs only; bodies are joined back afterwards.
    """
    stratum = (
        when(col("reason").isNull(), col("sensor_type"))
        .otherwise("held")
        .alias("stratum")
    )
    strata = materialize(
        validate_queue_messages(messages).select("receipt_id", stratum), "strata"
    )
    sort_key = xxhash64(lit(seed), "receipt_id")
    sampled_ids = top_per_key(
        strata, ["stratum"], [sort_key, "receipt_id"], sample_size, "_place"
    )
    sampled_ids = sampled_ids.join(
        strata.groupBy("stratum").agg(count("*").alias("stratum_size")), "stratum"
    )
    # Safe to broadcast: at most ``sample_size`` rows for each declared sensor type and for the ``held`` stratum.
    return messages.join(broadcast(sampled_ids), "receipt_id").select(
        "receipt_id", "stratum", "body", "stratum_size"
    )


def _body_hash() -> Column:
    """Return the SHA-256 digest of the body, so that bodies can be compared without shuffling them."""
    return unhex(sha2("body", 256)).alias("digest")
