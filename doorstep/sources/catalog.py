"""Discover tables and filter them by column metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from doorstep import files
from doorstep.functions import quoted

_SCHEMA_READER_THREADS = 16


def discover_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Return the tables in a catalog database, or a Parquet folder if ``location`` has a slash."""
    if "/" not in location:
        names = [
            table.name
            for table in spark.catalog.listTables(location)
            if not table.isTemporary
        ]
        return {name: spark.table(f"{location}.{quoted(name)}") for name in names}

    entries = files.list_names(spark, location)
    with ThreadPoolExecutor(_SCHEMA_READER_THREADS) as pool:
        tables = pool.map(
            lambda entry: spark.read.parquet(f"{location}/{entry}"), entries
        )
        return {
            entry.removesuffix(".parquet"): table
            for entry, table in zip(entries, tables)
        }


def filter_by_column_prefix(
    tables: Mapping[str, DataFrame], prefixes: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the tables with a column name that starts with any prefix (case-insensitive)."""
    lowercase_prefixes = tuple(prefix.lower() for prefix in prefixes)
    return {
        name: table
        for name, table in tables.items()
        if any(
            column.lower().startswith(lowercase_prefixes) for column in table.columns
        )
    }
