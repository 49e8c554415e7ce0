"""Visit staffing metrics: helper acceptances, withdrawals, push responses and fill times."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from doorstep.functions.aggregates import is_true
from doorstep.functions.times import hours_between, minutes_between, week_start
from doorstep.operators.as_of import as_of_join
from doorstep.operators.percentiles import describe_groups
from doorstep.operators.slices import KeySlices
from doorstep.operators.timeline import Timeline, following
from doorstep.plans.history.changes import read_deduplicated_changes
from doorstep.plans.history.event_log import (
    CANCEL_TAP,
    CONFIRM_TAP,
    push_events,
    tap_events,
)
from doorstep.plans.history.lifecycle import FINAL_ACTIONS
from doorstep.plans.rules import get_bonus_offers, is_completed
from doorstep.scratch import materialize_if_needed
from doorstep.sources.tables import read_tables

ACCEPTED = "accepted"
WITHDREW = "helper_cancelled"
_ENGAGEMENT_ACTIONS = (ACCEPTED, WITHDREW, *FINAL_ACTIONS)
# Identifies an action by visit, account and timestamp.
_ACTION_KEY = ["visit_id", "account_id", "inserted_at"]


def with_outcomes(timeline: Timeline, events: DataFrame) -> DataFrame:
    """Return engagement start and end events, with the next one as ``outcome`` and ``ended_at``."""
    transitions = events.filter(col("action").isin(*_ENGAGEMENT_ACTIONS))
    return timeline.scan(
        transitions, outcome=following("action"), ended_at=following("inserted_at")
    )


def _with_reply(
    actions: DataFrame, replies: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``replied_at``: the account's next reply on the same visit, if within ``tolerance``."""
    *join_keys, time_col = _ACTION_KEY
    replies = materialize_if_needed(replies.select(*_ACTION_KEY).distinct())
    joined = as_of_join(
        materialize_if_needed(actions), replies, join_keys, time_col, same_time="after"
    )
    reply_time = col("after.inserted_at")
    within_tolerance = reply_time <= col("inserted_at") + tolerance
    return joined.select(
        *actions.columns, when(within_tolerance, reply_time).alias("replied_at")
    )


def helper_flow_outcomes(
    spark: SparkSession, data_dir: str, late_notice_hours: float = 24.0
) -> DataFrame:
    """Return the outcome of each acceptance and, for withdrawals, the hours of notice given."""
    events, visits = read_tables(spark, data_dir, "visit_events", "visits")
    events = events.filter(col("action").isin(*_ENGAGEMENT_ACTIONS))
    timeline, events = read_deduplicated_changes(events, "helper_id", "action")
    schedules = visits.select(col("id").alias("visit_id"), "scheduled_for")
    notice_hours = when(
        col("outcome") == WITHDREW, hours_between("ended_at", "scheduled_for")
    )
    acceptances = with_outcomes(timeline, events).filter(col("action") == ACCEPTED)
    return timeline.join(acceptances, schedules, "left").select(
        "event_id",
        "visit_id",
        "helper_id",
        col("inserted_at").alias("accepted_at"),
        coalesce("outcome", lit("open")).alias("outcome"),
        "ended_at",
        hours_between("inserted_at", "ended_at").alias("hours_held"),
        notice_hours.alias("notice_hours"),
        is_true(notice_hours < late_notice_hours).alias("late_cancel"),
    )


def cancel_click_funnel(
    spark: SparkSession, data_dir: str, step_minutes: float = 10.0
) -> DataFrame:
    """Compute the weekly funnel from cancel button tap to confirmation to withdrawal."""
    app_events, events = read_tables(spark, data_dir, "app_events", "visit_events")
    step_timeout = timedelta(minutes=step_minutes)
    attempts = (
        tap_events(app_events, [CANCEL_TAP]).select(*_ACTION_KEY).dropna().distinct()
    )
    confirmations = _with_reply(
        attempts, tap_events(app_events, [CONFIRM_TAP]), step_timeout
    )
    confirmations = confirmations.withColumnsRenamed(
        {"inserted_at": "attempted_at", "replied_at": "inserted_at"}
    )
    return (
        _with_reply(
            confirmations, events.filter(col("action") == WITHDREW), step_timeout
        )
        .groupBy(week_start("attempted_at").alias("week_date"))
        .agg(
            count("*").alias("attempts"),
            count("inserted_at").alias("confirmed"),
            count("replied_at").alias("cancelled"),
        )
        .withColumn("cancel_rate", col("cancelled") / col("attempts"))
    )


def push_response_times(
    spark: SparkSession, data_dir: str, within_hours: float = 24.0
) -> DataFrame:
    """Summarize how often and how quickly recipients accept the visit, by push notification type."""
    contacts, events = read_tables(spark, data_dir, "contact_logs", "visit_events")
    pushes = (
        push_events(contacts)
        .select("event_id", *_ACTION_KEY, col("reason_code").alias("notification_name"))
        .dropna(subset=_ACTION_KEY)
        .distinct()
    )
    responses = _with_reply(
        pushes, events.filter(col("action") == ACCEPTED), timedelta(hours=within_hours)
    ).withColumn("minutes", minutes_between("inserted_at", "replied_at"))
    percentiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    return describe_groups(
        responses, ["notification_name"], "minutes", percentiles
    ).select(
        "notification_name",
        col("row_count").alias("pushes"),
        col("value_count").alias("answered"),
        *percentiles,
    )


def bonus_fill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to first acceptance, grouped by the highest bonus active at acceptance."""
    visits, events, records = read_tables(
        spark, data_dir, "visits", "visit_events", "visit_records"
    )
    first_acceptances = materialize_if_needed(
        events.filter(col("action") == ACCEPTED)
        .groupBy("visit_id")
        .agg(F.min("inserted_at").alias("filled_at"))
    )
    offers = get_bonus_offers(records)
    best_offers = (
        KeySlices(offers, ["visit_id"], ["bonus_id"])
        .join(offers, first_acceptances)
        .filter(col("filled_at").between(col("offered_from"), col("offered_until")))
        .groupBy("visit_id")
        .agg(F.max("amount_in_cents").alias("best_offer"))
    )
    fill_times = (
        first_acceptances.join(visits.withColumnRenamed("id", "visit_id"), "visit_id")
        .join(best_offers, "visit_id", "left")
        .withColumn("bonus_cents", zeroifnull("best_offer"))
        .withColumn("hours", hours_between("inserted_at", "filled_at"))
    )
    sum_columns = {"done": is_true(is_completed()).cast("int")}
    bonus_stats = describe_groups(
        fill_times, ["bonus_cents"], "hours", {"median_wait_hours": 0.5}, sum_columns
    )
    return bonus_stats.select(
        "bonus_cents",
        col("row_count").alias("visit_count"),
        col("mean").alias("mean_wait_hours"),
        "median_wait_hours",
        (col("done") / col("row_count")).alias("completed_share"),
    )
