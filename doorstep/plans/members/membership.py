"""Active member counts, cohort retention and visit eligibility audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    when,
    zeroifnull,
)

from doorstep.functions.times import day_of, month_start
from doorstep.operators.as_of import as_of_join
from doorstep.operators.intervals import daily_totals
from doorstep.plans.members.status import is_active, classify_status
from doorstep.plans.rules import LAST_FULL_DAY, is_completed
from doorstep.scratch import materialize_if_needed
from doorstep.sources.tables import read_table, read_tables


def _is_last_status_active() -> Column:
    """Return an aggregate that is 1 if the group's latest status is active, otherwise 0."""
    return max_by(is_active("new_status").cast("int"), struct("inserted_at", "id"))


def member_status_census(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 7, 1),
    last_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Count members, active members, activations and deactivations per organization and day."""
    status_log, members = read_tables(spark, data_dir, "member_status_log", "members")
    changes = (
        status_log.groupBy("member_id", day_of("inserted_at").alias("date"))
        .agg(_is_last_status_active().alias("active"))
        .withColumn(
            "was", lag("active").over(Window.partitionBy("member_id").orderBy("date"))
        )
        .join(
            members.selectExpr("id as member_id", "organization_name"),
            "member_id",
            "left",
        )
    )
    active_delta = col("active") - zeroifnull("was")
    return daily_totals(
        changes,
        ["organization_name"],
        first_day,
        last_day,
        stocks={
            "member_count": isnull("was").cast("int"),
            "active_members": active_delta,
        },
        flows={
            "activated": (active_delta > 0).cast("int"),
            "lost": (active_delta < 0).cast("int"),
        },
    )


def member_retention_cohorts(
    spark: SparkSession, data_dir: str, last_day: date = LAST_FULL_DAY
) -> DataFrame:
    """Compute month-end retention for member cohorts defined by month of first activation."""
    member_window = Window.partitionBy("member_id")

    def months_since_cohort(month: Column) -> Column:
        return months_between(month, "cohort_month").cast("int")

    next_month = lead("month").over(member_window.orderBy("month"))
    last_month = lit(last_day.replace(day=1))
    return (
        read_table(spark, data_dir, "member_status_log")
        .groupBy("member_id", month_start("inserted_at").alias("month"))
        .agg(
            _is_last_status_active().alias("active"),
            bool_or(is_active("new_status")).alias("activated"),
        )
        .filter(col("month") <= last_month)
        .withColumn(
            "cohort_month",
            F.min(when(col("activated"), col("month"))).over(member_window),
        )
        .filter(col("month") >= col("cohort_month"))
        .withColumn(
            "holds_through",
            coalesce(
                months_since_cohort(next_month) - 1, months_since_cohort(last_month)
            ),
        )
        .withColumn(
            "months_since",
            explode(sequence(months_since_cohort(col("month")), "holds_through")),
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("cohort_size"), F.sum("active").alias("active_members"))
        .withColumn("retention", col("active_members") / col("cohort_size"))
    )


def visit_eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed visits whose member was not active at the start, with their next activation."""
    visits, status_log = read_tables(spark, data_dir, "visits", "member_status_log")
    visit_starts = visits.filter(is_completed()).selectExpr(
        "id as visit_id", "member_id", "started_at as at"
    )
    status_log = materialize_if_needed(
        status_log.groupBy("member_id", col("inserted_at").alias("at")).agg(
            max_by(classify_status("new_status"), "id").alias("status"),
            bool_or(is_active("new_status")).alias("activates"),
        )
    )
    flagged_visits = (
        as_of_join(visit_starts.dropna(), status_log, ["member_id"], "at")
        .select(
            *visit_starts.columns,
            coalesce("before.status", lit("unknown")).alias("member_status"),
            col("before.at").alias("status_logged_at"),
        )
        .filter(col("member_status") != "active")
    )
    return as_of_join(
        materialize_if_needed(flagged_visits),
        status_log.filter("activates"),
        ["member_id"],
        "at",
    ).select(
        "visit_id",
        "member_id",
        "member_status",
        "status_logged_at",
        col("after.at").alias("next_active_at"),
    )
