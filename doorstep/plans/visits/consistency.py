"""Consistency checks for recorded visit times and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, regr_count

from doorstep.functions.aggregates import correlation
from doorstep.functions.times import seconds_between
from doorstep.operators.intervals import period_overlaps
from doorstep.plans.rules import (
    filter_completed_in_person,
    is_completed,
    get_latest_records,
)
from doorstep.sources.tables import read_table, read_tables


def mileage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate app-reported distances with recorded visit distance and commute time."""
    visits, records = read_tables(spark, data_dir, "visits", "visit_records")
    unpivot_expr = """stack(2,
        'in_visit', path_meters, visit_distance,
        'commute', commute_miles, commute_seconds) as (measure, by_app, recorded)"""
    return (
        filter_completed_in_person(visits)
        .join(get_latest_records(records, "path", "map_distance"), "visit_id", "left")
        .withColumn(
            "commute_seconds", seconds_between("commute_started_at", "started_at")
        )
        .selectExpr("associate_type", unpivot_expr)
        .groupBy("associate_type", "measure")
        .agg(
            regr_count("by_app", "recorded").alias("pair_count"),
            F.round(correlation("by_app", "recorded"), 2).alias("correlation"),
        )
    )


def helper_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed visits that overlap another completed visit by the same helper."""
    visits = read_table(spark, data_dir, "visits").filter(
        is_completed() & isnotnull("helper_id")
    )
    overlaps = period_overlaps(
        visits, ["helper_id"], "id", "started_at", "completed_at"
    )
    return overlaps.filter(col("overlaps") > 0).select(
        col("id").alias("visit_id"),
        "helper_id",
        col("overlaps").alias("overlapping_visits"),
        (col("overlap_seconds") / 60).alias("overlap_minutes"),
    )
