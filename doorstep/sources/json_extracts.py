"""Ingest query results delivered as JSON files, each containing one array of objects."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    is_variant_null,
    isnull,
    lit,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from doorstep.functions.payloads import try_cast_text
from doorstep.functions.times import timestamp
from doorstep.scratch import materialize, release
from doorstep.sinks.loads import format_for_warehouse
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.file_scanners import iter_json_array_elements
from doorstep.task_files import distribute_files

_ELEMENTS_PER_BATCH = 1000

# Variant types accepted by each family of Spark types. Other types are parsed from strings.
_ACCEPTED_VARIANT_TYPES = {
    BooleanType: "BOOLEAN",
    IntegralType: "BIGINT",
    FractionalType: "BIGINT|DECIMAL|DOUBLE",
    ArrayType: "ARRAY",
    MapType: "OBJECT",
    StructType: "OBJECT",
}


def read_json_extract(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read one row per array element: ``file``, JSON ``text``, typed ``record`` and ``problems``.

    ``problems`` lists the fields whose values do not match their declared type; missing keys and
    JSON nulls are allowed. Elements are validated individually, whereas Spark's JSON reader would
    mark the whole array as corrupt. A file that is not a JSON array produces one row with null
    ``text``. Files are read in parallel and streamed, so they can be of any size.
    """

    def explode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            elements = iter_json_array_elements(path)
            while chunk := list(islice(elements, _ELEMENTS_PER_BATCH)):
                yield pa.record_batch(
                    {"file": [path] * len(chunk), "text": pa.array(chunk, "string")}
                )

    fields = StructType.fromDDL(schema).fields
    elements_df = (
        distribute_files(spark, folder)
        .mapInArrow(explode_files, "file string, text string")
        .withColumn("entries", try_parse_json("text").try_cast("map<string,variant>"))
        .withColumn(
            "record",
            struct(*[_cast_field(field).alias(field.name) for field in fields]),
        )
    )

    def flag_type_mismatch(name: str) -> Column:
        value = col("entries")[name]
        has_value = value.isNotNull() & ~is_variant_null(value)
        return when(has_value & col("record")[name].isNull(), name)

    problems = (
        when(isnull("text"), array(lit("not a JSON array")))
        .when(col("entries").isNull(), array(lit("not a JSON object")))
        .otherwise(
            array_compact(array(*[flag_type_mismatch(field.name) for field in fields]))
        )
    )
    return elements_df.select("file", "text", "record", problems.alias("problems"))


def ingest_json_extract(
    spark: SparkSession,
    folder: str,
    schema: str,
    target: str,
    quarantine: str,
    run_time: datetime,
    replace: bool = False,
) -> DataFrame:
    """Load a JSON extract into a table, quarantining records that fail schema validation.

    Rows get a load timestamp and upper-case column names. They are appended to the table or replace
    it, and the table is created if missing. The quarantine is a stored table written in the same
    mode, so every input record lands in exactly one of the two. Retrying a failed run does not
    duplicate rejected records.
    """
    elements_df = materialize(read_json_extract(spark, folder, schema))
    is_valid = size("problems") == 0
    rejected_df = (
        elements_df.filter(~is_valid)
        .drop("record")
        .withColumn("run_time", timestamp(run_time))
    )
    valid_df = format_for_warehouse(
        elements_df.filter(is_valid).select("record.*"), run_time
    )

    table = StoredTable(spark, target)
    quarantine_table = StoredTable(spark, quarantine)
    # The target table records its matching quarantine version. Any later version comes from a
    # failed run and is rolled back.
    quarantine_table.append(
        rejected_df, to_version=0 if replace else table.progress().get(quarantine, 0)
    )
    write = table.replace if replace else table.append
    write(valid_df, {quarantine: quarantine_table.version()})
    release(elements_df)
    return table.read()


def _cast_field(field: StructField) -> Column:
    value = col("entries")[field.name]
    data_type = field.dataType.simpleString()
    variant_type = schema_of_variant(value)
    for type_family, accepted_types in _ACCEPTED_VARIANT_TYPES.items():
        if isinstance(field.dataType, type_family):
            return when(
                variant_type.rlike(f"^({accepted_types})"), value.try_cast(data_type)
            )
    return when(
        variant_type == "STRING", try_cast_text(value.cast("string"), data_type)
    )
