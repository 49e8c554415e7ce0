"""Data quality checks on the visit source tables, to be run before a build."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from doorstep.functions.payloads import json_object
from doorstep.operators.slices import KeySlices
from doorstep.plans.tracking.tracks import is_at_origin, has_coordinates
from doorstep.scratch import materialize_if_needed, new_scratch_path
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import check_schema, read_table

CHECKS = ("repeated_id", "unknown_visit", "bad_value")


@dataclass(frozen=True)
class _ValueRule:
    """A predicate that flags invalid rows in a source table, and the columns it requires."""

    columns: tuple[str, ...]
    is_bad: Callable[..., Column]


_VALUE_RULES = {
    "visit_events": _ValueRule(
        ("data_after_change",),
        lambda payload: payload.isNotNull() & json_object(payload).isNull(),
    ),
    "visit_path_nodes": _ValueRule(
        ("lon", "lat"), lambda lon, lat: ~has_coordinates() | is_at_origin()
    ),
    "visit_records": _ValueRule(
        ("inserted_at", "valid_until"), lambda start, end: end < start
    ),
    "app_events": _ValueRule(
        ("original_timestamp", "received_at"),
        lambda tapped, received: tapped.isNull()
        | (tapped > received + timedelta(hours=24)),
    ),
}


def _find_failing_rows(table_name: str, df: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each failing row as JSON, once per failed check.

    Failing ids are computed from narrow aggregates. They are normally few enough for Spark to
    broadcast, which avoids shuffling the full rows.
    """
    rule = _VALUE_RULES[table_name]
    indexed = df.withColumn(
        "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    duplicate_ids = (
        indexed.groupBy("id")
        .agg(F.min("_place").alias("_passing_place"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    orphan_ids = (
        df.select("visit_id").dropna().distinct().join(visits, "visit_id", "left_anti")
    )
    failure_conditions = [
        col("_place") != col("_passing_place"),
        col("_unknown"),
        rule.is_bad(*map(col, rule.columns)),
    ]
    failed_checks = concat_ws(" ", *map(when, failure_conditions, CHECKS))
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    orphan_ids = materialize_if_needed(orphan_ids.withColumn("_unknown", lit(True)))
    return (
        KeySlices(df, ["visit_id"], ["id"])
        .join(
            indexed.join(materialize_if_needed(duplicate_ids), "id", "left"),
            orphan_ids,
            "left",
        )
        .withColumn("_failed", failed_checks)
        .withColumn("check_name", explode(split(nullif("_failed", lit("")), " ")))
        .select(
            lit(table_name).alias("table_name"),
            "check_name",
            to_json(struct(*df.columns), json_options).alias("row"),
        )
    )


def source_quality_audit(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count and quarantine source rows with a duplicate id, an unknown visit or an invalid value.

    Raises ``SchemaError`` before processing if a required column is missing or has the wrong type.
    """
    check_schema(spark, data_dir, "visits", ["id"])
    for name, rule in _VALUE_RULES.items():
        check_schema(spark, data_dir, name, ["id", "visit_id", *rule.columns])

    visits = read_table(spark, data_dir, "visits").selectExpr("id as visit_id")
    sources = {name: read_table(spark, data_dir, name) for name in _VALUE_RULES}
    quarantine_table = StoredTable(
        spark, quarantine or new_scratch_path(spark, "quarantine")
    )
    failing_dfs = [_find_failing_rows(name, df, visits) for name, df in sources.items()]
    quarantine_table.replace(reduce(DataFrame.union, failing_dfs))

    row_counts = [
        df.select(lit(name).alias("table_name"), count("*").alias("total_rows"))
        for name, df in sources.items()
    ]
    join_keys = ["table_name", "check_name"]
    failures = (
        quarantine_table.read().groupBy(*join_keys).agg(count("*").alias("failed_rows"))
    )
    return (
        reduce(DataFrame.union, row_counts)
        .withColumn("check_name", explode(lit(list(CHECKS))))
        .join(failures, join_keys, "left")
        .fillna(0, ["failed_rows"])
    )
