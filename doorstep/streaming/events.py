"""Streaming jobs for visit events, contacts and app taps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from doorstep.functions.times import day_of
from doorstep.operators.joins import semi_join, anti_join
from doorstep.plans.history.changes import event_position, read_changes
from doorstep.plans.history.event_log import change_events, push_events, tap_events
from doorstep.plans.history.point_in_time import with_bonus
from doorstep.plans.history.staffing import ACCEPTED
from doorstep.plans.rules import get_bonus_offers
from doorstep.scratch import materialize_if_needed
from doorstep.sinks.loads import upsert_latest
from doorstep.sinks.stored_table import Progress, StoredTable
from doorstep.streaming.runner import (
    FILES_PER_BATCH,
    is_batch_applied,
    read_affected_partitions,
    read_landing_stream,
    run_batches,
)

VISIT_FIELDS = ("state", "helper_id", "is_virtual", "scheduled_for")


def keep_latest_taps(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert app events, keeping the most recently received record for each event ID."""
    table = StoredTable(spark, target)
    taps = read_landing_stream(spark, landing, "app_events", files_per_batch).select(
        "id", "event_name", "visit_id", "event_timestamp", "received_at"
    )

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        upsert_latest(table, batch_df, ["id"], "received_at", progress)

    run_batches(taps, table, upsert_batch)
    return table.read()


def _latest_values_sql() -> str:
    """Build SQL to merge partial states, taking each field from the latest event that set it."""
    aggregations = ", ".join(
        f"max_by({field}, {field}_set_by) AS {field}, max({field}_set_by) AS {field}_set_by"
        for field in (*VISIT_FIELDS, "last_action")
    )
    return f"SELECT visit_id, {aggregations}, max(last_event_at) last_event_at FROM {{rows}} GROUP BY 1"


def keep_visit_states(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each visit's current state from partial updates that may be late or duplicated.

    The table tracks which event set each field, so a late event cannot overwrite a newer value.
    """
    table = StoredTable(spark, target)
    events = read_landing_stream(spark, landing, "visit_events", files_per_batch)
    changes = {field: col(f"{field}_after") for field in VISIT_FIELDS}
    events = read_changes(
        events, "action", *[f"{field}_after" for field in VISIT_FIELDS]
    )
    partial_states = events.select(
        "visit_id",
        *[value.alias(field) for field, value in changes.items()],
        *[
            when(value.isNotNull(), event_position()).alias(f"{field}_set_by")
            for field, value in changes.items()
        ],
        col("action").alias("last_action"),
        event_position().alias("last_action_set_by"),
        col("inserted_at").alias("last_event_at"),
    )

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.merge(batch_df, ["visit_id"], _latest_values_sql(), progress)

    run_batches(partial_states, table, upsert_batch)
    return table.read().select(
        "visit_id", *VISIT_FIELDS, "last_action", "last_event_at"
    )


def keep_event_feed(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append visit changes, push notifications and cancel taps to one deduplicated event feed."""
    table = StoredTable(spark, target, partition_by="event_date")
    events, contacts, taps = (
        read_landing_stream(spark, landing, name, files_per_batch)
        for name in ("visit_events", "contact_logs", "app_events")
    )
    stream_df = (
        change_events(events)
        .union(push_events(contacts))
        .union(tap_events(taps))
        .filter(isnotnull("visit_id"))
        .selectExpr(
            "event_source", "event_id", "visit_id", "action", "inserted_at as event_at"
        )
        .withColumn("event_date", day_of("event_at"))
    )

    def append_new_events(batch_df: DataFrame, progress: Progress) -> None:
        if table.exists():
            # Duplicates share an event date, so only the batch's partitions need to be read.
            batch_df = anti_join(
                batch_df, read_affected_partitions(batch_df, table, "event_date")
            )
        table.append(batch_df, progress)

    run_batches(
        stream_df, table, append_new_events, reduce=lambda batch_df: batch_df.distinct()
    )
    return table.read().drop("event_date")


def keep_earned_bonuses(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Record each bonus active when a helper accepted, exactly once and in any arrival order.

    Acceptances and offers are buffered in a state table partitioned by the last day on which they
    can match, so a batch skips partitions before its own earliest day.
    """
    bonus_table = StoredTable(spark, target)
    state_table = StoredTable(spark, f"{target}/seen", partition_by="last_day")
    events = read_landing_stream(spark, landing, "visit_events", files_per_batch)
    acceptances = read_changes(events.filter(col("action") == ACCEPTED), "helper_id")
    offers = get_bonus_offers(
        read_landing_stream(spark, landing, "visit_records", files_per_batch)
    )

    def find_new_matches(df: DataFrame) -> DataFrame:
        candidate_acceptances = df.dropna(subset="event_id").select(
            *acceptances.columns, "is_new"
        )
        candidate_offers = df.dropna(subset="bonus_id").selectExpr(
            *offers.columns, "is_new as new_offer"
        )
        return (
            with_bonus(candidate_acceptances, candidate_offers, how="inner")
            .filter("is_new or new_offer")
            .select(
                "event_id",
                "bonus_id",
                "visit_id",
                "helper_id",
                col("inserted_at").alias("accepted_at"),
                col("priority_bonus_at_event").alias("bonus_amount"),
            )
        )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        (earliest_day,) = batch_df.agg(
            F.min(day_of(coalesce("inserted_at", "offered_from")))
        ).first()
        state_df = batch_df.limit(0)
        if earliest_day and state_table.exists():
            state_df = state_table.read(lambda day: day is None or day >= earliest_day)
        existing_df = semi_join(
            state_df, materialize_if_needed(batch_df.select("visit_id").distinct())
        )
        new_df = materialize_if_needed(
            anti_join(batch_df, existing_df.select("event_id", "bonus_id"))
        )
        if not is_batch_applied(bonus_table, progress):
            combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
                existing_df, True
            )
            bonus_table.append(find_new_matches(combined_df), progress)
        state_table.append(new_df, progress)

    stream_df = acceptances.unionByName(
        offers.filter("offered_from <= offered_until"), True
    ).withColumn("last_day", day_of(coalesce("inserted_at", "offered_until")))
    run_batches(
        stream_df,
        state_table,
        process_batch,
        reduce=lambda batch_df: batch_df.distinct(),
    )
    return bonus_table.read()
