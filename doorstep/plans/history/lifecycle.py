"""Reports on visit states and state transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from doorstep.functions.aggregates import last_non_null
from doorstep.functions.times import day_of, seconds_between
from doorstep.operators.as_of import as_of_join
from doorstep.operators.chains import reach_probabilities
from doorstep.operators.intervals import daily_totals
from doorstep.operators.timeline import following, key_sum, last_known, row_number
from doorstep.plans.history.changes import (
    event_position,
    read_changes,
    read_deduplicated_changes,
)
from doorstep.plans.history.event_log import call_visit_id
from doorstep.plans.rules import LAST_FULL_DAY
from doorstep.scratch import materialize, materialize_if_needed
from doorstep.sources.tables import read_table, read_tables

# Actions that end a visit, and actions that only annotate one.
FINAL_ACTIONS = ("completed", "cancelled", "expired", "terminated")
_ANNOTATION_ACTIONS = ("flagged", "checked")


def visit_state_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals each visit spent in one state, with duration and event count."""
    timeline, changes = read_deduplicated_changes(
        read_table(spark, data_dir, "visit_events"), "state_after"
    )
    state = col("state_after")
    transitions = timeline.scan(
        changes,
        state_before=last_known(state, inclusive=False),
        event_number=row_number(),
        events=key_sum(lit(1)),
    ).filter(state.isNotNull() & ~state.eqNullSafe(col("state_before")))
    intervals = timeline.scan(
        transitions,
        spell_number=row_number(),
        valid_to=following("inserted_at"),
        next_start=following("event_number"),
    )
    event_count = coalesce("next_start", col("events") + 1) - col("event_number")
    return intervals.select(
        "visit_id",
        "spell_number",
        state.alias("state"),
        col("inserted_at").alias("valid_from"),
        "valid_to",
        seconds_between("inserted_at", "valid_to").alias("seconds"),
        event_count.alias("event_count"),
    )


def visit_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 1, 1),
    last_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Count the visits in each state at the end of every day, and how many entered it that day."""
    changes = read_changes(read_table(spark, data_dir, "visit_events"), "state_after")
    state_deltas = (
        changes.groupBy("visit_id", day_of("inserted_at").alias("date"))
        .agg(last_non_null("state_after", event_position()).alias("new"))
        .dropna()
        .withColumn(
            "old", lag("new").over(Window.partitionBy("visit_id").orderBy("date"))
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .selectExpr("date", "stack(2, new, 1, old, -1) as (state, change)")
        .dropna()
    )
    delta = col("change")
    totals = daily_totals(
        state_deltas,
        ["state"],
        first_day,
        last_day,
        stocks={"visit_count": delta},
        flows={"entered": greatest(delta, lit(0))},
    )
    return totals.filter(col("visit_count") > 0).select(
        "date", "state", "visit_count", "entered"
    )


def visit_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that differ between the table and the change log, or are missing from either."""
    visits, events = read_tables(spark, data_dir, "visits", "visit_events")
    compare_cols = ("state", "scheduled_for")
    table_state = visits.select(
        col("id").alias("visit_id"),
        lit(True).alias("in_table"),
        *[col(name).alias(f"table_{name}") for name in compare_cols],
    )
    log_state = (
        read_changes(events, "state_after", "scheduled_for_after")
        .groupBy("visit_id")
        .agg(
            lit(True).alias("in_log"),
            last_non_null("state_after", event_position()).alias("log_state"),
            last_non_null("scheduled_for_after", event_position()).alias(
                "log_scheduled_for"
            ),
        )
    )

    def label_mismatch(name: str) -> Column:
        return when(~col(f"table_{name}").eqNullSafe(col(f"log_{name}")), name)

    missing_label = when(isnull("in_table"), "no_visit").when(
        isnull("in_log"), "no_events"
    )
    return (
        table_state.join(log_state, "visit_id", "full")
        .select(
            "visit_id",
            coalesce(missing_label, *map(label_mismatch, compare_cols)).alias(
                "problem"
            ),
            *[f"{side}_{name}" for name in compare_cols for side in ("table", "log")],
        )
        .filter(col("problem").isNotNull())
    )


def contacts_by_visit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, comments and calls by the visit's state as of the contact time."""
    contacts, events = read_tables(spark, data_dir, "contact_logs", "visit_events")
    visit_id = when(col("source_table") == "ivr_calls", call_visit_id()).otherwise(
        col("visit_id")
    )
    contacts = contacts.select(
        "id", "source_table", "type", visit_id.alias("visit_id"), "inserted_at"
    )
    states = (
        read_changes(events, "state_after")
        .groupBy("visit_id", "inserted_at")
        .agg(last_non_null("state_after", col("event_id")).alias("state"))
    )
    matched = as_of_join(
        materialize_if_needed(contacts.dropna(subset="visit_id").distinct()),
        materialize_if_needed(states.dropna()),
        ["visit_id"],
        "inserted_at",
    )
    status = col("before.state").alias("visit_status")
    return matched.groupBy("source_table", "type", status).agg(
        count("*").alias("contact_count"),
        count_distinct("visit_id").alias("visit_count"),
    )


def visit_completion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visit completion probability after each action, using a Markov chain of actions."""
    action = col("action")
    events = read_table(spark, data_dir, "visit_events").filter(
        ~action.isin(*_ANNOTATION_ACTIONS)
    )
    timeline, actions = read_deduplicated_changes(events, "action")
    is_final = action.isin(*FINAL_ACTIONS)
    actions = timeline.scan(
        actions,
        ended=last_known(when(is_final, True), inclusive=False),
        next_action=following(action),
    )
    transitions = materialize(
        actions.filter(isnull("ended"))
        .groupBy(
            action.alias("state"),
            when(~is_final, col("next_action")).alias("next_state"),
        )
        .count()
    )
    outgoing_count = F.sum(when(isnotnull("next_state"), col("count")).otherwise(0))
    return (
        transitions.groupBy("state")
        .agg(outgoing_count.alias("transitions"))
        .join(reach_probabilities(transitions, "completed"), "state", "left")
        .select(
            col("state").alias("action"),
            "transitions",
            zeroifnull("probability").alias("completion_probability"),
        )
    )
