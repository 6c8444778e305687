"""Functions for parsing JSON of unknown schema while preserving value types.

``from_json`` can return any JSON value as a string, but then ``"1.5"`` is indistinguishable from ``1.5``
and ``"[]"`` from ``[]``. Spark's VARIANT preserves types, but rejects duplicate keys and serializes NaN
as a string. ``mark_strings`` therefore prefixes every string with a space. In the resulting *marked values*,
which the other functions take and return, the first character identifies the type and SQL null is JSON null.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    replace,
    size,
    substr,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from wattloom.functions.columns import evaluate_once

STRING_MARKER = " "

# Passing options also stops the optimizer from pruning fields, which would hide their type errors.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "__corrupt__",
}
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")
# Generated randomly per process and never persisted, so input cannot forge it. It does not affect any result.
_SENTINEL = f"seal_{secrets.token_hex(12)}"


def parse_single_value(
    json_text: Column, data_type: StructType | StringType, non_finite: bool = True
) -> Column:
    """Parse ``json_text`` into a one-element array, or null unless it is exactly one JSON value of ``data_type``.

    Spark ignores anything after the first value, so the input is wrapped in an array between two
    sentinels. Input that injects an element, or closes the array and opens another, displaces a
    sentinel and is rejected. A struct is returned with one extra field, which is null.
    """
    is_struct = isinstance(data_type, StructType)
    sentinel_json = f'{{"{_SENTINEL}":true}}' if is_struct else f'"{_SENTINEL}"'
    element_type = (
        StructType(list(data_type)).add(_SENTINEL, BooleanType())
        if is_struct
        else data_type
    )
    wrapper_schema = (
        StructType()
        .add("list", ArrayType(element_type))
        .add("__corrupt__", StringType())
    )
    wrapped_json = concat(
        lit(f'{{"list":[{sentinel_json},'), json_text, lit(f",{sentinel_json}]}}")
    )

    def unwrap(parsed: Column) -> Column:
        first, last = (get(parsed["list"], index) for index in (0, 2))
        has_sentinels = (
            first[_SENTINEL] & last[_SENTINEL]
            if is_struct
            else (first == _SENTINEL) & (last == _SENTINEL)
        )
        return when(
            parsed["__corrupt__"].isNull() & has_sentinels,
            F.slice(parsed["list"], 2, 1),
        )

    return evaluate_once(
        from_json(
            wrapped_json,
            wrapper_schema,
            {**_PARSER_OPTIONS, "allowNonNumericNumbers": str(non_finite).lower()},
        ),
        unwrap,
    )


def mark_strings(json_text: Column) -> Column:
    """Prefix every JSON string with a space. The space also added after each closing quote is ignored as whitespace."""
    return _replace_literal(
        _normalize_escaped_quotes(json_text), '"', '"' + STRING_MARKER
    )


def to_marked_string(string: Column) -> Column:
    """Convert a plain string to a marked value."""
    return concat(lit(STRING_MARKER), string)


def shape(value: Column, if_null: str = "null") -> Column:
    """Classify a value as 'object', 'list' or 'scalar', or return ``if_null`` if it is null."""
    value_type = (
        when(is_object(value), "object")
        .when(is_list(value), "list")
        .otherwise("scalar")
    )
    return when(value.isNull(), if_null).otherwise(value_type)


def is_string(value: Column) -> Column:
    return value.startswith(STRING_MARKER)


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_list(value: Column) -> Column:
    return value.startswith("[")


def is_number(value: Column) -> Column:
    return ~substring(value, 1, 1).isin(STRING_MARKER, "{", "[", "t", "f")


def is_blank(value: Column) -> Column:
    """Check whether a value is null, "", [], {}, false or the number zero."""
    return value.isNull() | value.isin(
        STRING_MARKER, "[]", "{}", "false", "0", "0.0", "-0.0"
    )


def text(value: Column) -> Column:
    """Return a string's content or a number's or boolean's literal text, and null for any other value."""
    return when(is_string(value), substr(value, lit(2))).when(
        ~(is_object(value) | is_list(value)), btrim(value, lit('"'))
    )


def number(value: Column) -> Column:
    """Cast a JSON number to double, stripping the quotes Spark adds when it serializes non-finite numbers."""
    return when(is_number(value), btrim(value, lit('"')).try_cast("double"))


def elements(value: Column) -> Column:
    """Parse a JSON array into its elements."""
    return from_json(value, ArrayType(StringType()), _PARSER_OPTIONS)


def parse_object(value: Column) -> Column:
    """Parse a JSON object into a map with marked keys, keeping the last value of any duplicate key."""

    def deduplicate_keys(parsed_map: Column) -> Column:
        keys = map_keys(parsed_map)
        last_entries = F.filter(
            map_entries(parsed_map),
            lambda entry, i: ~array_contains(
                F.slice(keys, i + 2, size(keys)), entry["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), parsed_map).otherwise(
            map_from_entries(last_entries)
        )

    return evaluate_once(
        from_json(value, "map<string,string>", _PARSER_OPTIONS), deduplicate_keys
    )


def extract_string_values(json_text: Column) -> Column:
    """Extract and unescape all string values, at any depth, from valid unmarked JSON. Keys are excluded."""
    quoted_strings = regexp_extract_all(
        _normalize_escaped_quotes(json_text), lit(r'"[^"]*"\s*:?'), 0
    )
    values = F.filter(quoted_strings, lambda string: ~string.endswith(":"))
    return elements(concat(lit("["), array_join(values, ","), lit("]")))


def dumps(value: Column) -> Column:
    """Serialize a marked value as unmarked JSON."""
    array_json = to_json(array(text(value)))
    normalized = _normalize_escaped_quotes(value)
    for literal in _NON_FINITE_LITERALS:
        normalized = _replace_literal(normalized, f'"{literal}"', literal)
    return when(is_string(value), btrim(array_json, lit("[]"))).otherwise(
        _replace_literal(normalized, '"' + STRING_MARKER, '"')
    )


def _normalize_escaped_quotes(json_text: Column) -> Column:
    """Rewrite escaped backslashes and quotes as Unicode escapes, so every remaining quote delimits a string."""
    return _replace_literal(
        _replace_literal(json_text, "\\\\", "\\u005c"), '\\"', "\\u0022"
    )


def _replace_literal(column: Column, old: str, new: str) -> Column:
    return replace(column, lit(old), lit(new))
