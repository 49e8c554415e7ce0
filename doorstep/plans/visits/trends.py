"""Trends in visit duration, distance and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from doorstep.functions.times import day_of
from doorstep.operators.rolling import rolling_means
from doorstep.plans.rules import CALENDAR_START, is_completed
from doorstep.plans.warehouse.dates import date_dimension
from doorstep.scratch import materialize, materialize_if_needed
from doorstep.sources.tables import read_table, read_tables


def visits_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked, completed and cancelled visits per day, joined to the date dimension.

    Days without visits are included, so rollups by week, month or weekday need no gap filling.
    """
    daily_counts = materialize(
        read_table(spark, data_dir, "visits")
        .filter(col("scheduled_for").isNotNull())
        .groupBy(day_of("scheduled_for").alias("date"))
        .agg(
            count("*").alias("booked_visits"),
            count_if(is_completed()).alias("completed_visits"),
            count_if(col("state") == "cancelled").alias("cancelled_visits"),
        )
    )
    first_date, last_date = daily_counts.agg(F.min("date"), F.max("date")).first()
    num_days = (last_date - first_date).days + 1 if first_date else 0
    calendar = date_dimension(spark, first_date or CALENDAR_START, num_days)
    return calendar.join(daily_counts, "date", "left").fillna(0)


def rolling_visit_means(
    spark: SparkSession, data_dir: str, window: int = 20, min_count: int = 15
) -> DataFrame:
    """Compute rolling means of duration and distance over all visits in completion order."""
    measures = {
        "mean_duration_mins": "observed_duration_mins",
        "mean_visit_distance": "visit_distance",
    }
    visits = read_table(spark, data_dir, "visits").filter(
        col("completed_at").isNotNull()
    )
    return rolling_means(
        visits, ["completed_at", "id"], measures, window, min_count
    ).select(col("id").alias("visit_id"), "completed_at", "recency_rank", *measures)


def rolling_means_without_zeros(
    spark: SparkSession, data_dir: str, window: int = 7, min_count: int = 2
) -> DataFrame:
    """Compute rolling means of daily distance and cancellations per home state, ignoring zeros."""
    visits, members = read_tables(spark, data_dir, "visits", "members")
    daily = materialize_if_needed(
        visits.filter(col("scheduled_for").isNotNull())
        .join(
            members.selectExpr("id as member_id", "state as home_state"),
            "member_id",
            "left",
        )
        .groupBy("home_state", day_of("scheduled_for").alias("scheduled_date"))
        .agg(
            F.sum("visit_distance").alias("distance"),
            count_if(col("state") == "cancelled").alias("cancellations"),
        )
    )
    measures = {"mean_distance": "distance", "mean_cancellations": "cancellations"}
    smoothed = rolling_means(
        daily,
        ["scheduled_date"],
        measures,
        window,
        min_count,
        keys=["home_state"],
        skip_zeros=True,
    )
    return smoothed.select("home_state", "scheduled_date", *measures)
