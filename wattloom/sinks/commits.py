"""Shared sink helpers: schema validation, write failure classification and staging for atomic commits."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException, PythonException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattloom.folders import Folder
from wattloom.session import observe_row_count

STAGING_DIR = "_staging"
# Spark error conditions and Java exception classes that indicate a cancelled or interrupted job.
_CANCELLATION_ERRORS = {
    "SPARK_JOB_CANCELLED",
    "java.lang.InterruptedException",
    "java.nio.channels.ClosedByInterruptException",
}
# PySpark's API misuse errors also subclass one of these.
_PROGRAMMING_ERRORS = (
    AssertionError,
    AttributeError,
    LookupError,
    RuntimeError,
    TypeError,
    ValueError,
)


class SchemaMismatch(Exception):
    """Raised when the data's columns or types don't match the destination schema."""


def get_write_failure_reason(error: Exception) -> str | None:
    """Classify a write failure. Return None if it is not a sink error, such as a Python bug or a cancellation."""
    if isinstance(error, (SchemaMismatch, AnalysisException)):
        return "sink_analysis"
    if isinstance(
        error, (PythonException, *_PROGRAMMING_ERRORS)
    ) or _CANCELLATION_ERRORS & _get_error_causes(error):
        return None
    return (
        "sink_failure"
        if isinstance(error, (PySparkException, Py4JJavaError, OSError))
        else None
    )


def _get_error_causes(error: Exception) -> set[str | None]:
    """Return the Spark error conditions and Java class names of ``error`` and its cause chain."""
    error_names = (
        {error.getCondition()} if isinstance(error, PySparkException) else set()
    )
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None:
        error_names.add(cause.getClass().getName())
        if "getCondition" in dir(cause):
            error_names.add(cause.getCondition())
        cause = cause.getCause()
    return error_names


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def new_commit_id() -> str:
    return uuid.uuid4().hex


def validate_commit_id(commit_id: str) -> str:
    if not re.fullmatch(r"[\w-]+", commit_id, re.ASCII):
        raise ValueError(
            f"a commit id consists of letters, digits, '_' and '-', unlike {commit_id!r}"
        )
    return commit_id


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise ``SchemaMismatch`` unless both schemas have the same column names and types, in any order."""
    actual_cols, expected_cols = (
        {(field.name, field.dataType.simpleString()) for field in schema}
        for schema in (actual, expected)
    )
    if actual_cols != expected_cols:
        raise SchemaMismatch(
            f"{table_name}: expected {sorted(expected_cols - actual_cols)}, found {sorted(actual_cols - expected_cols)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name. Raise if any is missing or has the wrong type."""
    missing_cols = set(schema.names) - set(df.columns)
    if missing_cols:
        raise SchemaMismatch(f"{table_name}: the rows lack {sorted(missing_cols)}")
    df = df.select(schema.names)
    validate_schema(df.schema, schema, table_name)
    return df


def write_to_staging(
    df: DataFrame,
    table_dir: Folder,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> tuple[Folder, int]:
    """Write ``df`` to a staging directory hidden from readers, and return the directory and the row count."""
    staging_dir = table_dir / f"{STAGING_DIR}/{uuid.uuid4().hex}"
    df, get_row_count = observe_row_count(df)
    df.write.partitionBy(*partition_by).format(file_format).options(
        **(options or {})
    ).save(staging_dir.path)
    return staging_dir, get_row_count()
