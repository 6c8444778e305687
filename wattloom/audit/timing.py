"""Reports on ingestion lag and queue backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wattloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    micros_between,
    period_number,
    utc_day,
)
from wattloom.operators.percentiles import exact_percentiles
from wattloom.operators.records import explode_readings
from wattloom.operators.verdicts import validate_queue_messages
from wattloom.sensors import TIME_COL, TYPED_POINT_KEY
from wattloom.session import materialize

_MINUTES_PER_DAY = DAY // MINUTE


def compute_ingest_lag(messages: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Return lag statistics and counts of late and out-of-order readings, per sensor type and day received."""
    readings = explode_readings(validate_queue_messages(messages))
    arrivals = readings.groupBy(*TYPED_POINT_KEY, "received_at", TIME_COL).agg(
        count("*").alias("copies")
    )
    arrivals = materialize(arrivals, "arrivals").filter(col(TIME_COL).isNotNull())
    arrivals = arrivals.withColumns(
        {"day": utc_day("received_at"), "lag": micros_between(TIME_COL, "received_at")}
    )

    # The max event time before an arrival comes from either the same hour or the running max over earlier hours.
    hourly = arrivals.withColumn("hour", period_number("received_at", HOUR))
    point_hour_key = [*TYPED_POINT_KEY, "hour"]
    prior_hours_window = (
        Window.partitionBy(*TYPED_POINT_KEY)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_hours_max = hourly.groupBy(*point_hour_key).agg(
        F.max(F.max(TIME_COL)).over(prior_hours_window).alias("newest_before")
    )
    hour_window = Window.partitionBy(*point_hour_key).orderBy(
        unix_micros("received_at")
    )
    max_prior_time = greatest(
        "newest_before",
        F.max(TIME_COL).over(hour_window.rangeBetween(Window.unboundedPreceding, -1)),
    )
    flagged = hourly.join(prior_hours_max, point_hour_key).withColumn(
        "overtaken", max_prior_time > col(TIME_COL)
    )

    group_key = ["sensor_type", "day"]
    reading_count = col("copies")
    totals = flagged.groupBy(*group_key).agg(
        F.sum(reading_count).alias("readings"),
        (F.max("lag") / SECOND).alias("max_seconds"),
        F.sum(when(col("lag") > late_after, reading_count).otherwise(0)).alias("late"),
        F.sum(when(col("overtaken"), reading_count).otherwise(0)).alias("out_of_order"),
    )
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95}
    return totals.join(
        exact_percentiles(arrivals, group_key, "lag", percentiles, "copies"), group_key
    ).select(
        *group_key,
        "readings",
        *((col(name) / SECOND).alias(name) for name in percentiles),
        "max_seconds",
        "late",
        "out_of_order",
    )


def compute_backlog_by_minute(messages: DataFrame) -> DataFrame:
    """Return the number of waiting messages and their earliest send time at each minute boundary.

    Wait intervals are never exploded by minute. Each emits a +1 and a -1 event for every day that
    it overlaps, and a running sum over a day's events gives the backlog.
    """
    start_minute, end_minute = (
        period_number(timestamp_micros(unix_micros(name) - 1), MINUTE) + 1
        for name in ("sent_at", "received_at")
    )
    wait_intervals = (
        messages.groupBy("message_id")
        .agg(
            F.min("sent_at").alias("sent_at"), F.min("received_at").alias("received_at")
        )
        .select(start_minute.alias("first"), end_minute.alias("end"), "sent_at")
        .filter(col("first") < col("end"))
    )
    days = sequence(
        floor_div(col("first"), _MINUTES_PER_DAY),
        floor_div(col("end") - 1, _MINUTES_PER_DAY),
    )
    day_start = col("day") * _MINUTES_PER_DAY
    start_event = struct(
        greatest("first", day_start).alias("minute"), lit(1).alias("change")
    )
    end_event = struct(
        least("end", day_start + _MINUTES_PER_DAY).alias("minute"),
        lit(-1).alias("change"),
    )
    deltas = (
        wait_intervals.withColumn("day", explode(days))
        .select("day", "sent_at", inline(array(start_event, end_event)))
        .groupBy("day", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.min(when(col("change") < 0, col("sent_at"))).alias("sent_at"),
        )
    )
    # While the backlog is non-empty, the oldest message yet to be received has already been sent, so it is in the backlog.
    asc_window, desc_window = (
        Window.partitionBy("day").orderBy(order)
        for order in (asc("minute"), desc("minute"))
    )
    backlog_intervals = deltas.select(
        "minute",
        lead("minute").over(asc_window).alias("until"),
        F.sum("change").over(asc_window).alias("waiting"),
        F.min("sent_at")
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("oldest_sent_at"),
    )
    backlog = backlog_intervals.filter(col("waiting") > 0).withColumn(
        "minute", explode(sequence("minute", col("until") - 1))
    )
    return backlog.select(
        timestamp_micros(col("minute") * MINUTE).alias("minute_at"),
        "waiting",
        "oldest_sent_at",
    )
