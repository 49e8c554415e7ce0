"""Ticket volume and status duration metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    trim,
    try_divide,
    when,
)

from doorstep.functions.text import unquote
from doorstep.functions.times import hours_between, month_start, timestamp
from doorstep.operators.timeline import Timeline, following
from doorstep.plans.rules import EXTRACT_TIME, is_completed
from doorstep.plans.tickets.fields import MEMBER_FIELD_ID, get_member_locations
from doorstep.sources.tables import read_table, read_tables


def ticket_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly tickets per 1,000 completed visits by the member's county segmentation."""
    history, members, lookups, visits = read_tables(
        spark, data_dir, "issue_field_history", "members", "lookups", "visits"
    )
    is_active_member_field = col("is_active") & (trim("field_id") == MEMBER_FIELD_ID)
    tickets = (
        history.groupBy("issue_id")
        .agg(
            month_start(F.min("updated_at")).alias("month_date"),
            F.max(when(is_active_member_field, unquote("value"))).alias("id"),
            bool_or("is_active").alias("is_ticket"),
        )
        .filter("is_ticket")
        .drop("issue_id")
    )
    completed_visits = visits.filter(is_completed()).select(
        month_start("completed_at"), "member_id", lit(False)
    )
    is_ticket = col("is_ticket")
    return (
        tickets.union(completed_visits)
        .dropna(subset="month_date")
        .join(get_member_locations(members, lookups), "id", "left")
        .fillna("unknown", ["segmentation"])
        .groupBy("month_date", "segmentation")
        .agg(
            count_if(is_ticket).alias("ticket_count"),
            count_if(~is_ticket).alias("visit_count"),
        )
        .withColumn(
            "tickets_per_1000_visits",
            try_divide(1000 * col("ticket_count"), "visit_count"),
        )
    )


def ticket_status_durations(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute each ticket's working and waiting hours, first close time and reopen count."""
    status = col("value")
    updated_at = col("updated_at")
    as_of = timestamp(run_time)
    entries = (
        read_table(spark, data_dir, "issue_field_history")
        .filter(
            (trim("field_id") == "status") & status.isNotNull() & (updated_at < as_of)
        )
        .select("issue_id", updated_at, status)
    )
    timeline = Timeline(entries, ["issue_id"], ["updated_at", "value"])
    intervals = timeline.scan(
        timeline.distinct(entries), until=following(updated_at), then=following(status)
    )

    def sum_hours(condition: Column) -> Column:
        duration = hours_between(updated_at, coalesce("until", as_of))
        return F.sum(when(condition, duration).otherwise(0.0))

    is_closed = status == "closed"
    is_waiting = status == "waiting"
    return intervals.groupBy("issue_id").agg(
        F.min(updated_at).alias("opened_at"),
        F.max(when(isnull("until"), status)).alias("current_status"),
        F.min(when(is_closed, updated_at)).alias("first_closed_at"),
        sum_hours(~is_closed & ~is_waiting).alias("hours_working"),
        sum_hours(is_waiting).alias("hours_waiting"),
        count_if(is_closed & (col("then") != "closed")).alias("reopenings"),
    )
