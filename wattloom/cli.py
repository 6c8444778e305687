"""Command-line interface: ``python -m wattloom <command>``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from wattloom.ingest import (
    FEEDS,
    IngestError,
    Receipt,
    RetrySchedule,
    Warehouse,
    pending_by_reason,
    replay_held,
)
from wattloom.ingest.backoff import DEFAULT_RETRY_DELAYS
from wattloom.maintenance.republishing import to_queue_messages, publish_messages
from wattloom.plans import jobs
from wattloom.sensors import SENSORS, SensorType
from wattloom.session import build_session, drop_scratch
from wattloom.sinks import CatalogTable, path_table
from wattloom.sources.queue import BYTES_PER_BATCH, stream_messages
from wattloom.streaming.consumer import (
    consume_landing,
    consume_queue,
    consume_queue_once,
)
from wattloom.streaming.landing import LandingFolder
from wattloom.streaming.outages import CircuitBreaker, outage_journal_table


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    return options.command(options)


def _run_consume(options: argparse.Namespace) -> int:
    spark = build_session()
    schema = FEEDS[options.feed].schema
    if options.drop_redeliveries and "message_id" not in schema.names:
        raise SystemExit("--drop-redeliveries needs a feed with message ids")
    if options.archive and (options.drop_redeliveries or options.files_per_batch):
        raise SystemExit(
            "--archive goes with neither --drop-redeliveries nor --files-per-batch"
        )
    if options.archive:
        max_batch_bytes = options.bytes_per_batch or BYTES_PER_BATCH
        source = LandingFolder(
            spark,
            options.source,
            options.archive,
            options.format,
            schema,
            max_batch_bytes,
        )
        consume = consume_landing
    else:
        source = stream_messages(
            spark,
            options.source,
            options.format,
            schema,
            options.files_per_batch,
            options.bytes_per_batch,
        )
        consume = consume_queue_once if options.drop_redeliveries else consume_queue
    breaker = (
        CircuitBreaker(options.pause_after, options.rest)
        if options.pause_after
        else None
    )
    on_receipt = _print_receipt if options.report else None
    consume(
        source,
        _build_warehouse(spark, options),
        options.checkpoint,
        options.every,
        breaker,
        on_receipt,
    ).awaitTermination()
    if options.archive:
        source.release_empty()
    return 0


def _load(options: argparse.Namespace) -> int:
    spark, feed = build_session(), FEEDS[options.feed]
    source_df = (
        spark.read.schema(feed.schema).format(options.format).load(options.source)
    )
    return _commit_and_report(
        lambda: feed.ingest(
            source_df,
            _build_warehouse(spark, options),
            options.commit_id,
            options.strict,
        )
    )


def _run_replay(options: argparse.Namespace) -> int:
    feed = FEEDS[options.feed]
    if options.every_delivery and "message_id" not in feed.schema.names:
        raise SystemExit("--every-delivery needs a feed with message ids")
    warehouse = _build_warehouse(build_session(), options)
    return _commit_and_report(
        lambda: replay_held(
            warehouse, feed, options.every_delivery, options.redelivered_within
        )
    )


def _run_retry(options: argparse.Namespace) -> int:
    warehouse = _build_warehouse(build_session(), options)
    schedule = RetrySchedule(
        warehouse.ledger, options.waits, options.redelivered_within
    )
    receipt = schedule.replay(
        warehouse, options.as_of or datetime.now(UTC), options.include_parked
    )
    _print_receipt(receipt)
    return 1 if receipt.failed_tables else 0


def _run_republish(options: argparse.Namespace) -> int:
    spark = build_session()
    warehouse = _build_warehouse(spark, options)
    routed_sensors = (
        sensor for sensor in warehouse.sensors if sensor.name in warehouse.destinations
    )
    tables = {
        sensor: warehouse.destinations[sensor.name].read() for sensor in routed_sensors
    }
    try:
        publish_messages(
            to_queue_messages(tables, options.records_per_message),
            options.landing,
            options.format,
            options.export_id,
        )
    finally:
        drop_scratch(spark)
    return 0


def _run_withdraw(options: argparse.Namespace) -> int:
    print(
        json.dumps(
            {
                "withdrawn_from": _build_warehouse(build_session(), options).withdraw(
                    options.commit_id
                )
            }
        )
    )
    return 0


def _run_status(options: argparse.Namespace) -> int:
    """Print per-type balances, pending messages by reason and outages as JSON. Each is small enough to collect."""
    warehouse = _build_warehouse(build_session(), options)
    journal = outage_journal_table(warehouse)
    reports = {
        "tables": warehouse.balance().orderBy("sensor_type"),
        "pending": pending_by_reason(
            warehouse.ledger.read(), FEEDS[options.feed]
        ).orderBy("reason"),
        "outages": journal.read_commits(journal.commit_ids()[-1:])
        .filter("rows_waiting > 0")
        .orderBy("sensor_type"),
    }
    print(
        json.dumps(
            {
                name: [row.asDict() for row in df.collect()]
                for name, df in reports.items()
            },
            indent=2,
        )
    )
    return 0


def _commit_and_report(commit: Callable[[], Receipt]) -> int:
    """Run ``commit``, print its receipt as JSON even if it raises ``IngestError``, and return the exit code."""
    try:
        receipt, exit_code = commit(), 0
    except IngestError as error:
        receipt, exit_code = error.receipt, 1
    _print_receipt(receipt)
    return exit_code


def _print_receipt(receipt: Receipt) -> None:
    print(json.dumps(asdict(receipt)), flush=True)


def _run(options: argparse.Namespace) -> int:
    spark = build_session()
    try:
        result = jobs()[options.job](spark, options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()
    finally:
        drop_scratch(spark)
    return 0


def _run_list(_: argparse.Namespace) -> int:
    for name, job in jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")
    return 0


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    sensors = {sensor.name: sensor for sensor in SENSORS}
    sensors |= {
        name: SensorType(name, tuple(measures.split(",")))
        for name, measures in options.sensor
    }
    unknown_types = sorted(
        name for name, _ in options.table + options.path if name not in sensors
    )
    if unknown_types:
        raise SystemExit(
            f"--table or --path names undeclared sensor types: {', '.join(unknown_types)}"
        )
    warehouse = Warehouse.at(
        spark, options.warehouse, FEEDS[options.feed].schema, list(sensors.values())
    )
    tables = {
        name: CatalogTable(spark, table, sensors[name].schema)
        for name, table in options.table
    }
    tables |= {
        name: path_table(spark, path, sensors[name].schema, options.table_format)
        for name, path in options.path
    }
    return replace(
        warehouse, destinations=tables or warehouse.destinations, zone=options.zone
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    target_args = argparse.ArgumentParser(add_help=False)
    target_args.add_argument(
        "--warehouse",
        required=True,
        help="folder of the ledger and of one Parquet table per type",
    )
    target_args.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="TYPE=TABLE",
        help="write to catalog tables instead; a type without one is held as unrouted",
    )
    target_args.add_argument(
        "--path",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="TYPE=PATH",
        help="like --table, for a table that is addressed by path",
    )
    target_args.add_argument(
        "--table-format",
        default="parquet",
        help="format of those: parquet, orc, avro, json, csv, or a connector such as iceberg",
    )
    target_args.add_argument(
        "--sensor",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="TYPE=MEASURE,...",
        help="declare a further sensor type",
    )
    target_args.add_argument(
        "--zone",
        default="UTC",
        help="time zone of time texts without an offset (default: UTC)",
    )
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument("source", help="file, folder or pattern to read")
    source_args.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "orc"]
    )
    redelivery_args = argparse.ArgumentParser(add_help=False)
    redelivery_args.add_argument(
        "--redelivered-within",
        type=_parse_hours,
        metavar="HOURS",
        help="how long the queue keeps a message at most; older acknowledgements are then skipped",
    )

    parser = argparse.ArgumentParser(
        prog="wattloom", description="Building-sensor telemetry on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    consume = commands.add_parser(
        "consume",
        parents=[source_args, target_args],
        help="ingest queue messages as they land",
    )
    consume.add_argument(
        "--feed", default="queue", choices=["queue", "relayed", "landed"]
    )
    consume.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    consume.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    batch_limit = consume.add_mutually_exclusive_group()
    batch_limit.add_argument(
        "--bytes-per-batch",
        type=int,
        help="size of a batch's files together at most (default: 4 GiB)",
    )
    batch_limit.add_argument(
        "--files-per-batch",
        type=int,
        help="bound a batch by its number of files instead",
    )
    consume.add_argument(
        "--archive", help="folder to which each file moves once its messages are stored"
    )
    consume.add_argument(
        "--pause-after",
        type=int,
        metavar="FAILURES",
        help="rest a table that fails so often in a row, and catch it up once it works again",
    )
    consume.add_argument(
        "--rest",
        type=int,
        default=CircuitBreaker.rest,
        metavar="BATCHES",
        help="length of such a rest",
    )
    consume.add_argument(
        "--report",
        action="store_true",
        help="print what each batch wrote and held, as JSON lines",
    )
    consume.add_argument(
        "--drop-redeliveries", action="store_true", help="write each message only once"
    )
    consume.set_defaults(command=_run_consume)

    load = commands.add_parser(
        "load", parents=[source_args, target_args], help="ingest a table in one commit"
    )
    load.add_argument("--feed", required=True, choices=FEEDS)
    load.add_argument(
        "--commit-id", help="a name for the load; repeating it adds nothing"
    )
    load.add_argument(
        "--strict", action="store_true", help="exit with status 1 if anything was held"
    )
    load.set_defaults(command=_load)

    replay = commands.add_parser(
        "replay",
        parents=[target_args, redelivery_args],
        help="try the held messages again",
    )
    replay.add_argument("--feed", default="queue", choices=FEEDS)
    replay.add_argument(
        "--every-delivery",
        action="store_true",
        help="try all held deliveries of a message, not just its first, and write the first sound one",
    )
    replay.set_defaults(command=_run_replay)

    retry = commands.add_parser(
        "retry",
        parents=[target_args, redelivery_args],
        help="replay the held messages that are due",
    )
    retry.add_argument("--feed", default="queue", choices=["queue", "relayed"])
    retry.add_argument(
        "--waits",
        nargs="*",
        type=_parse_hours,
        default=DEFAULT_RETRY_DELAYS,
        metavar="HOURS",
        help="the wait after each failed try; one more failure parks a message (default: 24 48)",
    )
    retry.add_argument(
        "--as-of", type=_parse_timestamp, help="the time of this replay (default: now)"
    )
    retry.add_argument(
        "--include-parked",
        action="store_true",
        help="give the parked messages another try",
    )
    retry.set_defaults(command=_run_retry)

    republish = commands.add_parser(
        "republish",
        parents=[target_args],
        help="turn the tables back into queue messages",
    )
    republish.add_argument("landing", help="folder for the message files")
    republish.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "orc"]
    )
    republish.add_argument("--records-per-message", type=int, default=500)
    republish.add_argument(
        "--export-id", help="a name for the export; repeating it adds nothing"
    )
    republish.set_defaults(command=_run_republish, feed="queue")

    withdraw = commands.add_parser(
        "withdraw", parents=[target_args], help="take one load back out of the tables"
    )
    withdraw.add_argument(
        "commit_id", help="the id that the load was given, or that its receipt shows"
    )
    withdraw.add_argument("--feed", default="queue", choices=FEEDS)
    withdraw.set_defaults(command=_run_withdraw)

    status = commands.add_parser(
        "status",
        parents=[target_args],
        help="show what was written and what is still held",
    )
    status.add_argument("--feed", default="queue", choices=FEEDS)
    status.set_defaults(command=_run_status)

    run = commands.add_parser(
        "run", help="run a ready-made job over a folder of tables"
    )
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument(
        "--data", required=True, help="folder of the tables, or a warehouse"
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_run_list
    )
    return parser
