"""Materialized views of the message queue. Each has a table factory and a streaming job that populates the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    size,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from wattloom.analytics.air import ALERT_ABOVE, alerts
from wattloom.functions.columns import is_finite
from wattloom.functions.times import MINUTE, hour_start, add_micros
from wattloom.maintenance.merges import NEWEST_FIRST
from wattloom.operators.records import explode_readings, is_known_type, measure_columns
from wattloom.operators.series import (
    daily_counter_increases,
    deduplicated_samples,
    slice_for,
    with_session_start,
)
from wattloom.operators.skew import first_per_key, salted_join
from wattloom.operators.verdicts import validate_queue_messages, queue_readings
from wattloom.sensors import (
    BUILDING_COL,
    GEMS,
    IAQ,
    POINT_KEY,
    READING_KEY,
    SENSORS,
    TIME_COL,
    TYPED_POINT_KEY,
    get_distinct_measures,
)
from wattloom.session import materialize
from wattloom.sinks import AppendTable, DailyTable, DayLog, LatestTable
from wattloom.streaming.revision import EpisodeSpec, start_episode_stream
from wattloom.streaming.runner import start

_POINT_KEY_SCHEMA = "building_id string, measurement_point_id string"


def latest_readings_table(spark: SparkSession, path: str) -> LatestTable:
    measure_fields = ", ".join(
        f"{name} double" for name in get_distinct_measures(SENSORS)
    )
    lineage_fields = "receipt_id long, sent_at timestamp, position int"
    schema = f"sensor_type string, {_POINT_KEY_SCHEMA}, {measure_fields}, recorded_at timestamp, {lineage_fields}"
    return LatestTable(
        spark,
        path,
        schema,
        TYPED_POINT_KEY,
        [desc(name) for name in (TIME_COL, *NEWEST_FIRST)],
    )


def keep_latest_readings(
    messages: DataFrame, table: LatestTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each point's latest reading. The table is the only state; a batch writes just its latest row per key."""
    readings = explode_readings(validate_queue_messages(messages)).filter(
        col(TIME_COL).isNotNull()
    )

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        table.offer(
            first_per_key(batch, table.key, table.order).select("*", *measure_columns())
        )

    return start(
        readings.select(*TYPED_POINT_KEY, "measures", TIME_COL, *NEWEST_FIRST),
        write_batch,
        checkpoint,
        every,
    )


def hourly_iaq_table(spark: SparkSession, path: str) -> DailyTable:
    schema = f"{_POINT_KEY_SCHEMA}, hour_start timestamp, readings long, min_value double, max_value double, mean_value double"
    return DailyTable(spark, path, schema, "hour_start")


def keep_hourly_iaq(
    messages: DataFrame, table: DailyTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly statistics of each air-quality point's deduplicated readings. Late readings update their hour.

    The query is stateless. Readings are appended to a day-partitioned log alongside the checkpoint, and each
    batch recomputes the affected hours, reading only the log partitions for those days.
    """
    log = DayLog(
        table.spark,
        f"{checkpoint}/readings",
        f"{_POINT_KEY_SCHEMA}, recorded_at timestamp, value double",
        TIME_COL,
    )
    keys = [*POINT_KEY, "hour_start"]

    def with_hour_start(readings: DataFrame) -> DataFrame:
        return readings.withColumn("hour_start", hour_start(TIME_COL))

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        log.append(batch.distinct(), commit_id)
        if table.has_commit(commit_id):
            return
        readings = with_hour_start(log.read_commit(commit_id))
        if table.last_commit() is not None:
            affected_hours = readings.select(*keys).distinct()
            readings = (
                with_hour_start(log.read_matching(readings))
                .distinct()
                .join(affected_hours, keys, "left_semi")
            )
        hourly_stats = readings.groupBy(*keys).agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
        table.upsert(hourly_stats, keys, commit_id)

    valid_readings = queue_readings(messages, IAQ).filter(
        col(TIME_COL).isNotNull() & is_finite("value")
    )
    return start(
        valid_readings.select(*READING_KEY, "value"), write_batch, checkpoint, every
    )


def ingest_health_table(spark: SparkSession, path: str) -> DailyTable:
    metric_fields = "deliveries long, held long, held_share double, rows_written long"
    return DailyTable(
        spark,
        path,
        f"window_start timestamp, sensor_type string, {metric_fields}",
        "window_start",
    )


def keep_ingest_health(
    messages: DataFrame, table: DailyTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain delivery counts, quarantine rate and row counts per sensor type in 1-hour windows sliding by 15 minutes.

    The table is the only state: each batch's counts are merged into the affected day partitions exactly once.
    """
    sensor_type = col("sensor_type")
    is_quarantined = col("reason").isNotNull()
    deliveries = validate_queue_messages(messages).select(
        "received_at",
        when(is_known_type(sensor_type, SENSORS), sensor_type)
        .otherwise("unknown")
        .alias("sensor_type"),
        lit(1).alias("deliveries"),
        is_quarantined.cast("int").alias("held"),
        when(is_quarantined, 0).otherwise(col("record_count")).alias("rows_written"),
    )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("deliveries", "held", "rows_written")
        )
        window_totals = counts.groupBy("window_start", "sensor_type").agg(*sums)
        return window_totals.withColumn("held_share", col("held") / col("deliveries"))

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        if not table.has_commit(commit_id):
            windowed = batch.withColumn(
                "window_start", window("received_at", "1 hour", "15 minutes")["start"]
            )
            table.merge(
                aggregate_counts(windowed),
                lambda existing, new: aggregate_counts(existing.unionByName(new)),
                commit_id,
            )

    return start(deliveries, write_batch, checkpoint, every)


def daily_energy_table(spark: SparkSession, path: str) -> DailyTable:
    boundary_fields = "first_at timestamp, previous_at timestamp, next_at timestamp"
    return DailyTable(
        spark,
        path,
        f"{_POINT_KEY_SCHEMA}, day date, samples long, kwh double, resets long, {boundary_fields}",
        "day",
    )


def energy_days() -> EpisodeSpec:
    """Return the daily energy spec. A meter's day depends on the nearest samples from other days, however distant."""

    def derive(counters: DataFrame) -> DataFrame:
        daily_increases = daily_counter_increases(
            deduplicated_samples(counters, "kwh_sum"), POINT_KEY, slice_for(counters)
        )
        return daily_increases.withColumn("kwh", coalesce("rise", lit(0.0)))

    return EpisodeSpec(
        POINT_KEY,
        derive,
        col("first_at"),
        coalesce("previous_at", "first_at"),
        col("next_at"),
    )


def keep_daily_energy(
    messages: DataFrame, table: DailyTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily consumption per electricity meter. A late sample may also change the next day's first delta."""
    counters = queue_readings(messages, GEMS).filter(
        col(TIME_COL).isNotNull() & is_finite("kwh_sum")
    )
    return start_episode_stream(
        counters.select(*READING_KEY, "kwh_sum"),
        energy_days(),
        table,
        checkpoint,
        every,
    )


def iaq_alerts_table(spark: SparkSession, path: str) -> DailyTable:
    schema = f"{_POINT_KEY_SCHEMA}, opened_at timestamp, closed_at timestamp, samples long, peak_value double"
    return DailyTable(spark, path, schema, "opened_at")


def air_alerts() -> EpisodeSpec:
    """Return the air-quality alert spec. Outside an alert, only values above the threshold affect the result."""
    opened_at = col("opened_at")
    return EpisodeSpec(
        POINT_KEY,
        alerts,
        opened_at,
        opened_at,
        col("closed_at"),
        opens=col("value") > ALERT_ABOVE,
    )


def keep_iaq_alerts(
    messages: DataFrame, table: DailyTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain air-quality alerts. A late sample can open, close, split or retract an alert."""
    readings = queue_readings(messages, IAQ).filter(
        col(TIME_COL).isNotNull() & is_finite("value")
    )
    return start_episode_stream(
        readings.select(*READING_KEY, "value"), air_alerts(), table, checkpoint, every
    )


def building_sessions_table(spark: SparkSession, path: str) -> DailyTable:
    schema = "building_id string, started_at timestamp, ended_at timestamp, messages long, sensor_types int"
    return DailyTable(spark, path, schema, "started_at")


def building_session_spec(longest_gap: int) -> EpisodeSpec:
    """Return the building session spec. A session stays open for ``longest_gap`` after its last message."""

    def derive(events: DataFrame) -> DataFrame:
        return (
            with_session_start(events, [BUILDING_COL], longest_gap)
            .groupBy(BUILDING_COL, "started_at")
            .agg(
                F.max(TIME_COL).alias("ended_at"),
                count_distinct("message_id").alias("messages"),
                size(collect_set("sensor_type")).alias("sensor_types"),
            )
        )

    return EpisodeSpec(
        [BUILDING_COL],
        derive,
        col("started_at"),
        col("started_at"),
        add_micros("ended_at", longest_gap),
    )


def keep_building_sessions(
    messages: DataFrame,
    table: DailyTable,
    checkpoint: str,
    every: str | None = None,
    longest_gap: int = 150 * MINUTE,
) -> StreamingQuery:
    """Sessionize each building's messages. A late delivery can merge two sessions.

    When a batch affects a session, its distinct messages are recounted from the session start.
    """
    building_id = explode(array_distinct(col("readings")[BUILDING_COL])).alias(
        BUILDING_COL
    )
    valid_messages = validate_queue_messages(messages).filter(col("reason").isNull())
    events = valid_messages.select(
        building_id, col("sent_at").alias(TIME_COL), "message_id", "sensor_type"
    )
    return start_episode_stream(
        events, building_session_spec(longest_gap), table, checkpoint, every
    )


def range_alerts_table(spark: SparkSession, path: str) -> AppendTable:
    reading_fields = f"receipt_id long, position int, {_POINT_KEY_SCHEMA}, recorded_at timestamp, total_w double"
    return AppendTable(
        spark,
        path,
        f"{reading_fields}, alert string, stored_min double, stored_max double",
    )


def flag_out_of_range(
    messages: DataFrame,
    history: DataFrame,
    table: AppendTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for each power reading outside its meter's range in ``history``, or from an unknown meter.

    The minimum and maximum per meter are computed once, when the job starts.
    """
    power = col("total_w")
    min_max_aggs = (F.min(power).alias("stored_min"), F.max(power).alias("stored_max"))
    limits = materialize(
        history.filter(is_finite(power)).groupBy(*POINT_KEY).agg(*min_max_aggs),
        "power-limits",
    )
    readings = queue_readings(messages, GEMS).filter(is_finite(power))
    alert = (
        when(col("stored_min").isNull(), "no_history")
        .when(power < col("stored_min"), "below")
        .when(power > col("stored_max"), "above")
    )
    flagged = salted_join(
        readings, limits, POINT_KEY, ["receipt_id"], "left"
    ).withColumn("alert", alert)
    return start(
        flagged.dropna(subset="alert").select(table.schema.names),
        table.append,
        checkpoint,
        every,
    )
