"""Reconstruct each visit's state immediately before and after every event.

A payload contains only the keys changed by its event, so every attribute is forward-filled. Each
attribute group exposes its scans and derived columns separately, so that the full history can run
the scans for all groups together.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from doorstep.functions import ColumnOrName
from doorstep.functions.times import epoch_seconds, timestamp
from doorstep.operators.timeline import (
    Scan,
    following,
    last_known,
    previous,
    running_count,
)
from doorstep.plans.history.changes import read_deduplicated_changes
from doorstep.plans.rules import EXTRACT_TIME
from doorstep.sources.tables import read_table

# Labels for visits that do and do not require a vehicle.
_NEEDS_VEHICLE = "Transpo"
_NO_VEHICLE = "Non-Transpo"


def at_and_after_column_names(*names: str) -> list[str]:
    return [f"{name}_{timing}_event" for name in names for timing in ("at", "after")]


def forward_fill_scans(name: str, value: ColumnOrName) -> dict[str, Scan | Column]:
    """Return scans that forward-fill ``value`` into ``<name>_at_event`` and ``<name>_after_event``."""
    at_event, after_event = at_and_after_column_names(name)
    return {
        at_event: last_known(value, inclusive=False),
        after_event: coalesce(value, at_event),
    }


def state_scans() -> dict[str, Scan | Column]:
    return {
        **forward_fill_scans("visit_status", "state_after"),
        **forward_fill_scans("is_virtual", "is_virtual_after"),
        **forward_fill_scans("favorite_helpers_only", "favorite_helpers_only_after"),
        "next_event_at": following("inserted_at"),
    }


def validity_columns(run_time: datetime) -> dict[str, Column]:
    """Return validity interval columns. A visit's last event expires 100 years after ``run_time``."""
    far_future = timestamp(run_time) + expr("interval 100 years")
    return {
        "event_inserted_at": col("inserted_at"),
        "event_valid_until": coalesce("next_event_at", far_future),
    }


def transport_scans() -> dict[str, Scan | Column]:
    """Return scans that forward-fill whether a visit requires a vehicle.

    A cleared vehicle type is null and a forward fill would skip it, so a boolean derived from each
    change is filled instead.
    """
    after = col("required_vehicle_type_after")
    before = col("required_vehicle_type_before")
    needs_vehicle = when(~after.eqNullSafe(before), after.isNotNull())
    return forward_fill_scans("transpo", needs_vehicle) | {
        "has_previous": previous(lit(True))
    }


def transport_columns() -> dict[str, Column]:
    def to_label(flag_col: str) -> Column:
        return when(col(flag_col), _NEEDS_VEHICLE).otherwise(_NO_VEHICLE)

    return {
        "transpo_at_event": when(col("has_previous"), to_label("transpo_at_event")),
        "transpo_after_event": to_label("transpo_after_event"),
    }


def schedule_scans() -> dict[str, Scan | Column]:
    return forward_fill_scans("scheduled_for", "scheduled_for_after")


def schedule_columns() -> dict[str, Column]:
    """Return columns for the scheduled time at each event and the lead time in hours.

    The event that first sets a schedule has no prior value, so it uses the time it sets.
    """
    scheduled_for = coalesce(*at_and_after_column_names("scheduled_for"))
    lead_hours = (epoch_seconds(scheduled_for) - epoch_seconds("inserted_at")) / 3600
    return {
        "scheduled_for_at_event": scheduled_for,
        "hrs_event_to_scheduled_for_at_event": lead_hours,
    }


def schedule_rank() -> Scan:
    """Return a scan for the schedule version, incremented at booking and on every reschedule."""
    at_event, after_event = map(col, at_and_after_column_names("scheduled_for"))
    return running_count(
        (col("action") == "inserted") | ~at_event.eqNullSafe(after_event)
    )


def visit_state_timeline(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the visit status and flags before and after each event, with its validity interval."""
    events = read_table(spark, data_dir, "visit_events")
    timeline, changes = read_deduplicated_changes(
        events, "state_after", "is_virtual_after", "favorite_helpers_only_after"
    )
    state_cols = at_and_after_column_names(
        "visit_status", "is_virtual", "favorite_helpers_only"
    )
    return (
        timeline.scan(changes, **state_scans())
        .withColumns(validity_columns(run_time))
        .select(
            "event_id",
            "visit_id",
            "event_inserted_at",
            *state_cols,
            "event_valid_until",
        )
    )


def visit_transport_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each visit required a vehicle before and after every event."""
    events = read_table(spark, data_dir, "visit_events")
    timeline, changes = read_deduplicated_changes(
        events, "required_vehicle_type_after", "required_vehicle_type_before"
    )
    return (
        timeline.scan(changes, **transport_scans())
        .withColumns(transport_columns())
        .select("event_id", "visit_id", *at_and_after_column_names("transpo"))
    )


def visit_schedule_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's schedule version and its lead time to the scheduled start."""
    events = read_table(spark, data_dir, "visit_events")
    timeline, changes = read_deduplicated_changes(
        events, "action", "scheduled_for_after"
    )
    changes = timeline.scan(changes, **schedule_scans()).withColumns(schedule_columns())
    return timeline.scan(changes, scheduled_rank=schedule_rank()).select(
        "event_id",
        "visit_id",
        *at_and_after_column_names("scheduled_for"),
        "scheduled_rank",
        "hrs_event_to_scheduled_for_at_event",
    )
