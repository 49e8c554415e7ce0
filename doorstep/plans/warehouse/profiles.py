"""Discovery and profiling of tables that contain location data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from doorstep.scratch import materialize
from doorstep.sources.catalog import discover_tables, filter_by_column_prefix
from doorstep.sources.csv_files import write_csv

_COORDINATE_PREFIXES = ("lon", "lat")
_TIMESTAMP_COLUMNS = ("sent_at", "event_timestamp")
_PROFILED_COLUMN_TYPES = {"latitude": "double", "longitude": "double"} | dict.fromkeys(
    _TIMESTAMP_COLUMNS, "timestamp_ntz"
)


def _select_profiled_columns(table_name: str, df: DataFrame) -> DataFrame:
    available = {column.lower() for column in df.columns}
    projection = [
        (col(column) if column in available else lit(None))
        .try_cast(data_type)
        .alias(column)
        for column, data_type in _PROFILED_COLUMN_TYPES.items()
    ]
    return df.select(lit(table_name).alias("table_name"), *projection)


def profile_coordinate_tables(
    spark: SparkSession, location: str, output: str, replace: bool = False
) -> DataFrame:
    """Profile geolocated rows in every table with a coordinate-like column and write a CSV report.

    ``location`` is a catalog database or a folder of Parquet tables. All are read in one job.
    """
    tables = filter_by_column_prefix(
        discover_tables(spark, location), _COORDINATE_PREFIXES
    )
    geolocated_dfs = [
        _select_profiled_columns(name, df).dropna(subset=["latitude", "longitude"])
        for name, df in tables.items()
    ]
    # Add a null placeholder row per table so that tables without geolocated rows are reported too.
    names = explode(lit(list(tables)).cast("array<string>"))
    placeholders = _select_profiled_columns(
        "", spark.range(1, numPartitions=1)
    ).withColumn("table_name", names)
    report = materialize(
        reduce(DataFrame.union, geolocated_dfs, placeholders)
        .groupBy("table_name")
        .agg(
            count("latitude").alias("non_null_latlon_rows"),
            *[
                expr(f"{agg}({column}) as {agg}_{column}")
                for column in _TIMESTAMP_COLUMNS
                for agg in ("min", "max")
            ],
            avg("latitude").alias("avg_latitude"),
            avg("longitude").alias("avg_longitude"),
        )
    )
    write_csv(report.orderBy("table_name"), output, "replace" if replace else "error")
    return report
