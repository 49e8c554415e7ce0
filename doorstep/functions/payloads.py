"""Strict JSON parsing that returns null on invalid input instead of failing."""

from __future__ import annotations

import json
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    octet_length,
    repeat,
    when,
)

from doorstep.functions import ColumnOrName, as_column, let, quoted
from doorstep.functions.times import parse_iso_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: ColumnOrName, *path: str) -> Column:
    """Parse the JSON object at a key path into a map of strings.

    The result is null unless the input is exactly one valid JSON object and every key in the path
    resolves to an object. Nested values remain JSON strings and JSON nulls become SQL nulls.
    """
    # from_json ignores trailing content after the first value. To detect it, wrap the input in an
    # array and append a sentinel that is too long for the input to spoof. If the second parsed
    # element is the sentinel, the entire input was consumed as the first.
    text = as_column(text)
    sentinel = repeat(lit("x"), octet_length(text))
    schema, prefix = "map<string,string>", '{"seal":"'
    for key in reversed(path):
        schema = f"struct<{quoted(key)}:{schema}>"
        prefix = f"{{{json.dumps(key)}:{prefix}"
    suffix = '"' + "}" * (len(path) + 1)
    wrapped_json = concat(
        lit("["), text, lit(f",{prefix}"), sentinel, lit(f"{suffix}]")
    )

    def extract_if_valid(elements: Column) -> Column:
        first, second = (
            reduce(getitem, path, get(elements, index)) for index in (0, 1)
        )
        return when(second["seal"] == sentinel, first)

    return let(
        from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS),
        extract_if_valid,
    )


def json_text(text: ColumnOrName, *path: str) -> Column:
    """Return the value at a key path as a string, or null if missing or the JSON is invalid."""
    return json_object(text, *path[:-1])[path[-1]]


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast a string column to a Spark type, returning null for invalid values."""
    if data_type == "boolean":
        return when(text == "true", True).when(text == "false", False)
    if data_type in ("timestamp", "timestamp_ntz"):
        return parse_iso_timestamp(text)
    return text.try_cast(data_type)
