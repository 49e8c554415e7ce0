"""Daily member status history.

The log is aggregated to one row per member and day before any window function runs, so each
member's partition is bounded by the number of days, however often their status changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from doorstep.functions import ColumnOrName, as_column
from doorstep.functions.aggregates import is_true
from doorstep.functions.text import transition_label
from doorstep.functions.times import day_of
from doorstep.operators.intervals import expand_days
from doorstep.plans.rules import CALENDAR_START, LAST_FULL_DAY
from doorstep.scratch import new_scratch_path
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import read_table, read_tables

# Sentinel end date for a member's current status.
_OPEN_END_DATE = date(9999, 1, 1)


def is_active(status: ColumnOrName) -> Column:
    return is_true(as_column(status).startswith("active"))


def classify_status(status: ColumnOrName) -> Column:
    """Normalize a raw status to 'active', 'inactive', 'ineligible' or 'other'."""
    status = as_column(status)
    is_lapsed = status.isin("inactive", "ineligible")
    return when(is_active(status), "active").when(is_lapsed, status).otherwise("other")


def aggregate_daily_changes(status_log: DataFrame) -> DataFrame:
    """Aggregate the log per member and day into opening status, closing status and transitions.

    Transitions repeated on the same day are deduplicated, keeping the first occurrence.
    """
    first_logged = col("first_logged")
    transition = struct(
        first_logged, transition_label("old_status", "new_status").alias("label")
    )
    labels = sort_array(collect_list(transition))["label"]
    return (
        status_log.withColumn("change_date", day_of("inserted_at"))
        .groupBy("member_id", "change_date", "old_status", "new_status")
        .agg(
            count("*").alias("rows"),
            F.min(struct("inserted_at", "id")).alias("first_logged"),
        )
        .groupBy("member_id", "change_date")
        .agg(
            F.sum("rows").alias("log_rows"),
            count("*").alias("distinct_changes"),
            min_by("old_status", first_logged).alias("bod_state"),
            max_by("new_status", first_logged).alias("eod_state"),
            array_join(labels, " ::: ").alias("state_changes"),
        )
    )


def build_daily_status(
    status_log: DataFrame, members: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per member and day in the date range, from their first status change onward."""
    member_window = Window.partitionBy("member_id").orderBy("change_date")
    periods = aggregate_daily_changes(status_log).select(
        "member_id",
        col("change_date").alias("state_changed_date"),
        coalesce(lead("change_date").over(member_window), lit(_OPEN_END_DATE)).alias(
            "valid_until"
        ),
        classify_status("bod_state").alias("bod_state"),
        classify_status("eod_state").alias("eod_state"),
        lag(classify_status("eod_state")).over(member_window).alias("earlier_state"),
    )
    member_attributes = members.selectExpr(
        "id as member_id",
        "state as home_state",
        "county_state as home_county_state",
        "organization_name",
    )
    member_days = expand_days(
        periods.join(member_attributes, "member_id", "left"),
        greatest("state_changed_date", lit(first_day)),
        least(date_sub("valid_until", 1), lit(last_day)),
        "date",
    )

    eod_state = col("eod_state")
    is_change_day = col("date") == col("state_changed_date")
    previous_eod_state = when(is_change_day, col("earlier_state")).otherwise(eod_state)
    bod_state = coalesce(when(col("date") > first_day, previous_eod_state), "bod_state")
    return member_days.select(
        "member_id",
        "date",
        bod_state.alias("bod_state_clean"),
        eod_state.alias("eod_state_clean"),
        is_change_day.cast("int").alias("has_state_change"),
        when(is_change_day, transition_label(bod_state, eod_state))
        .otherwise(eod_state)
        .alias("delta_state"),
        "state_changed_date",
        col("valid_until").alias("new_status_valid_until_date"),
        "bod_state",
        "eod_state",
        *member_attributes.columns[1:],
    )


def member_status_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered raw status changes per member and day, to explain days with several changes."""
    return aggregate_daily_changes(read_table(spark, data_dir, "member_status_log"))


def member_status_daily(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = LAST_FULL_DAY,
) -> DataFrame:
    """Overwrite the target table with each member's daily opening and closing status."""
    status_log, members = read_tables(spark, data_dir, "member_status_log", "members")
    table = StoredTable(spark, target or new_scratch_path(spark, "member_status_daily"))
    table.replace(build_daily_status(status_log, members, CALENDAR_START, run_date))
    return table.read()
