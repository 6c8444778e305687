"""Small general-purpose column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, transform, when


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def switch(key: Column, cases: Mapping[str, Column]) -> Column:
    """Build a CASE WHEN expression that returns the entry of ``cases`` matching ``key``, or null if none matches."""
    result = None
    for name, value in cases.items():
        result = (F if result is None else result).when(key == name, value)
    return lit(None) if result is None else result


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite, or null if it is null. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return when(is_finite(value), to_column(value))


def has_variation(value: Column | str, decimals: int = 6) -> Column:
    """Aggregate function: return whether a group's values differ after rounding to ``decimals`` places."""
    return F.round(F.min(value), decimals) != F.round(F.max(value), decimals)
