"""Convert entity-attribute-value (EAV) rows into map columns or one wide row per entity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    flatten,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from doorstep.functions.payloads import try_cast_text
from doorstep.functions.text import unquote

SEPARATOR = " | "


@dataclass(frozen=True)
class Field:
    """A pivoted output column containing either a field's stored values or its option names."""

    field_id: str
    shows: Literal["value", "name"]
    column: str
    data_type: str = "string"


def concat_field_values(
    entries: DataFrame, id_col: str, options: DataFrame
) -> DataFrame:
    """Aggregate ``value`` and ``name`` strings and an ``entries`` count per entity and ``field_id``.

    ``options`` is a lookup from ``value`` to ``name``. Multiple values and their names are
    concatenated in value order. Duplicates are shuffled as counts and only expanded in the output.
    """

    def concat_items(attr: str) -> Column:
        non_null = F.filter("_items", lambda item: item[attr].isNotNull())
        repeated = transform(
            non_null, lambda item: array_repeat(item[attr], item["count"].cast("int"))
        )
        return array_join(flatten(repeated), SEPARATOR).alias(attr)

    item = struct("value", "name", "count")
    return (
        entries.groupBy(id_col, "field_id", "value")
        .count()
        .join(options, "value", "left")
        .groupBy(id_col, "field_id")
        .agg(
            sort_array(collect_list(item)).alias("_items"),
            F.sum("count").alias("entries"),
        )
        .select(
            id_col, "field_id", concat_items("value"), concat_items("name"), "entries"
        )
    )


def build_field_maps(entries: DataFrame, id_col: str, options: DataFrame) -> DataFrame:
    """Return ``field_values`` and ``field_names`` maps and an ``entries`` count for each entity."""
    field = when(col("field_id").isNotNull(), struct("field_id", "value", "name"))
    return (
        concat_field_values(entries, id_col, options)
        .groupBy(id_col)
        .agg(
            sort_array(collect_list(field)).alias("_all"),
            F.sum("entries").alias("entries"),
        )
        .select(
            id_col,
            map_from_arrays("_all.field_id", "_all.value").alias("field_values"),
            map_from_arrays("_all.field_id", "_all.name").alias("field_names"),
            "entries",
        )
    )


def pivot_fields(
    entries: DataFrame, id_col: str, options: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Pivot to one row per entity with a cleaned, typed column per field, or null if missing."""
    # Null out other fields so they aggregate before the shuffle without dropping their entities.
    is_requested = col("field_id").isin([field.field_id for field in fields])
    masked = entries.withColumns(
        {name: when(is_requested, col(name)) for name in ("field_id", "value")}
    )

    def extract_field(field: Field) -> Column:
        map_col = {"value": "field_values", "name": "field_names"}[field.shows]
        text = unquote(col(map_col)[field.field_id])
        return try_cast_text(text, field.data_type).alias(field.column)

    return build_field_maps(masked, id_col, options).select(
        id_col, *map(extract_field, fields)
    )
