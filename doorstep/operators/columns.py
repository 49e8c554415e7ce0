"""Column projections generated from a schema or field list."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from doorstep.functions import quoted
from doorstep.functions.payloads import try_cast_text, json_object


@dataclass(frozen=True)
class PayloadField:
    """A top-level key of a JSON column to extract as a typed column."""

    payload: str
    key: str
    data_type: str
    column: str


def extract_fields(df: DataFrame, fields: Sequence[PayloadField]) -> DataFrame:
    """Replace JSON columns with the listed fields, parsing each document once.

    Invalid JSON, a missing key or a type mismatch yields null.
    """
    payload_columns = sorted({field.payload for field in fields})
    extracted_columns = {
        field.column: try_cast_text(col(field.payload)[field.key], field.data_type)
        for field in fields
    }
    parsed = df.withColumns(
        {name: _parse_if_relevant(name, fields) for name in payload_columns}
    )
    return parsed.withColumns(extracted_columns).drop(*payload_columns)


def _parse_if_relevant(payload: str, fields: Sequence[PayloadField]) -> Column:
    """Parse JSON only if it contains a requested key or an escape sequence that could encode one.

    The substring check avoids the expensive parse for all other rows.
    """
    substrings = [f'"{field.key}"' for field in fields if field.payload == payload] + [
        "\\"
    ]
    return when(
        reduce(or_, map(col(payload).contains, substrings)), json_object(payload)
    )


def lower_case_except(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Lowercase column names, preserving order, and drop those in ``exclude`` (ignoring case)."""
    return df.selectExpr(*lower_case_projection(df.columns, exclude))


def lower_case_projection(
    columns: Sequence[str], exclude: Collection[str]
) -> list[str]:
    """Build the SQL select expressions for ``lower_case_except``."""
    excluded_names = {name.lower() for name in exclude}
    selected_columns = [name for name in columns if name.lower() not in excluded_names]
    return [f"{quoted(name)} AS {quoted(name.lower())}" for name in selected_columns]
