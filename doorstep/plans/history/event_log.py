"""Unified visit event log built from five sources, excluding text that contains personal data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_substr, upper

from doorstep.functions import ColumnOrName, as_column
from doorstep.functions.payloads import json_text
from doorstep.functions.text import extract_after_prefix
from doorstep.functions.times import timestamp
from doorstep.operators.slices import KeySlices
from doorstep.plans.history.changes import AFTER, BEFORE, clear_flag_payloads
from doorstep.sources.tables import read_tables

# The app taps included in visit history, and the booking cutoff for including a visit.
CANCEL_TAP = "cancel_visit_button_clicked"
CONFIRM_TAP = "yes_cancel_clicked"
LOGGED_TAPS = (CANCEL_TAP, CONFIRM_TAP)
BOOKED_AFTER = datetime(2022, 2, 1)

LOG_COLUMNS = (
    "visit_id",
    "event_id",
    "account_id",
    "helper_id",
    "action",
    "event_source",
    "reason_code",
    "reason_description",
    "inserted_at",
    "updated_at",
    AFTER,
    BEFORE,
)

# Matches a support code, such as VS_NO_ANSWER, in an upper-cased comment.
_SUPPORT_CODE_PATTERN = r"(?<![A-Z])VS[A-Z_\-)]+"


def _to_log_schema(rows: DataFrame, source: str, **mapping: ColumnOrName) -> DataFrame:
    """Map to the log schema. By default, visit, id and times pass through; the rest are null."""
    passthrough = {name: name for name in ("visit_id", "inserted_at", "updated_at")}
    mapping = passthrough | {"event_id": "id", "event_source": lit(source)} | mapping
    null_string = lit(None).cast("string")
    return rows.select(
        *[as_column(mapping.get(name, null_string)).alias(name) for name in LOG_COLUMNS]
    )


def _contact_events(
    contacts: DataFrame, source: str, **mapping: ColumnOrName
) -> DataFrame:
    return _to_log_schema(
        contacts.filter(col("source_table") == source), source, **mapping
    )


def change_events(events: DataFrame) -> DataFrame:
    changes = clear_flag_payloads(events).withColumn("event_source", lit("visit_event"))
    return changes.select(*LOG_COLUMNS)


def push_events(contacts: DataFrame) -> DataFrame:
    """Return push notifications. SMS and email are excluded because their recipients are PII."""
    return _contact_events(
        contacts.filter(col("type") == "PN"),
        "communication_logs",
        account_id=extract_after_prefix("recipient", "Account "),
        action="type",
        reason_code="notification_name",
    )


def comment_events(contacts: DataFrame) -> DataFrame:
    """Return staff comments that contain a support code, keeping the code but not the text."""
    comments = _contact_events(
        contacts,
        "visit_comments",
        account_id="creator_id",
        action=lit("vs_comment"),
        reason_code=regexp_substr(upper("content"), lit(_SUPPORT_CODE_PATTERN)),
    )
    return comments.filter(col("reason_code").isNotNull())


def call_visit_id() -> Column:
    """Extract an IVR call's visit id, which is only available in ``params``."""
    return json_text("params", "visit_id")


def call_events(contacts: DataFrame) -> DataFrame:
    return _contact_events(
        contacts,
        "ivr_calls",
        visit_id=call_visit_id(),
        action="type",
        reason_code=upper("status"),
        reason_description=json_text("params", "reason"),
    )


def tap_events(
    app_events: DataFrame, tap_names: Sequence[str] = LOGGED_TAPS
) -> DataFrame:
    return _to_log_schema(
        app_events.filter(col("event_name").isin(list(tap_names))),
        "segment_events",
        account_id="user_id",
        helper_id="context_traits_helper_id",
        action="event_name",
        inserted_at="original_timestamp",
        updated_at="original_timestamp",
    )


def union_event_sources(
    events: DataFrame,
    contacts: DataFrame,
    app_events: DataFrame,
    tap_names: Sequence[str],
) -> DataFrame:
    """Union the five sources in the log schema, without deduplicating."""
    sources = [
        change_events(events),
        push_events(contacts),
        comment_events(contacts),
        call_events(contacts),
        tap_events(app_events, tap_names),
    ]
    return reduce(DataFrame.unionByName, sources)


def visits_booked_after(visits: DataFrame, cutoff: datetime) -> DataFrame:
    return visits.filter(col("inserted_at") > timestamp(cutoff)).selectExpr(
        "id as visit_id"
    )


def visit_event_union(
    spark: SparkSession,
    data_dir: str,
    tap_names: Sequence[str] = LOGGED_TAPS,
    booked_after: datetime = BOOKED_AFTER,
) -> DataFrame:
    """Return distinct changes, pushes, coded comments, calls and cancel taps for recent visits."""
    visits, *sources = read_tables(
        spark, data_dir, "visits", "visit_events", "contact_logs", "app_events"
    )
    log = union_event_sources(*sources, tap_names)
    slices = KeySlices(log, ["visit_id"], ["event_id"])
    recent_visit_events = slices.join(
        log.distinct(), visits_booked_after(visits, booked_after)
    )
    return recent_visit_events.drop(slices.column)
