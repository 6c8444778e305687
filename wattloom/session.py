"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from wattloom import folders
from wattloom.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_BYTES = "parquet.block.size"

_scratch_dirs: dict[str | None, str] = {}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. All jobs also run on an externally created session."""
    builder = SparkSession.builder.appName("wattloom").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = None if folders.is_remote(spark) else spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or (
        sc and sc.getCheckpointDir()
    )
    if not checkpoint_dir and not (sc and sc.master.startswith("local")):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if checkpoint_dir not in _scratch_dirs:
        base_dir = (
            checkpoint_dir.rstrip("/") if checkpoint_dir else tempfile.gettempdir()
        )
        _scratch_dirs[checkpoint_dir] = f"{base_dir}/wattloom-{uuid.uuid4().hex}"
    return f"{_scratch_dirs[checkpoint_dir]}/{label}-{uuid.uuid4().hex[:12]}"


def drop_scratch(spark: SparkSession) -> None:
    """Delete this process's ``new_scratch_path`` directories. Call only once their data is no longer needed."""
    while _scratch_dirs:
        _, path = _scratch_dirs.popitem()
        Folder(spark, path).delete()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count without an extra scan."""
    rows, get_row_count = observe_row_count(rows)
    return materialize(rows, label), get_row_count()


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``rows`` with a count observation attached, and a function that returns the count after the write."""
    observation = Observation()
    return rows.observe(
        observation, count("*").alias("rows")
    ), lambda: observation.get.get("rows", 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def written(
    rows: DataFrame, label: str, split_by: str | None = None, parts: int = 1
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit, so a stream can safely use it in every micro-batch.

    Prefer this to ``cached`` for wide rows. A cached partition is read in full and is many times larger than its
    compressed source file, whereas these files are re-split on read and support column pruning.
    Set ``split_by`` to a column with at most ``parts`` distinct values to also enable partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    try:
        with _partitioned_writer(rows, split_by, parts) as writer:
            writer.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Folder(spark, path).delete()


@contextmanager
def written_as_table(
    rows: DataFrame, beside: str, split_by: str | None = None, parts: int = 1
) -> Iterator[DataFrame]:
    """Like ``written``, but use a temporary catalog table in the same namespace as the table ``beside``.

    This requires only the SQL interface, not filesystem access.
    """
    spark = rows.sparkSession
    suffix = f"_{uuid.uuid4().hex}"
    table_name = f"{beside[:-1]}{suffix}`" if beside.endswith("`") else beside + suffix
    try:
        with _partitioned_writer(rows, split_by, parts) as writer:
            writer.saveAsTable(table_name, "parquet")
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name} PURGE")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def _partitioned_writer(
    rows: DataFrame, split_by: str | None, parts: int
) -> Iterator[DataFrameWriter]:
    """Yield a writer that partitions by ``split_by``, if given, without sorting.

    Each task keeps one file open per partition. The row group size is divided among them to bound buffer memory.
    """
    if not split_by:
        yield rows.write
        return
    conf = rows.sparkSession.conf
    original_max_writers = conf.get(_OPEN_FILES)
    row_group_bytes = int(conf.get(_ROW_GROUP_BYTES, None) or 128 << 20)
    # Spark falls back to a sort-based write as soon as this limit is reached.
    conf.set(_OPEN_FILES, parts + 1)
    try:
        yield rows.write.partitionBy(split_by).option(
            _ROW_GROUP_BYTES, row_group_bytes // parts
        )
    finally:
        conf.set(_OPEN_FILES, original_max_writers)
