"""The visit history table: events from all sources, enriched with point-in-time attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from doorstep.operators.columns import extract_fields
from doorstep.operators.timeline import Timeline
from doorstep.plans.history import event_log, flows, states
from doorstep.plans.history.changes import CHANGE_FIELDS
from doorstep.plans.history.point_in_time import with_bonus, with_vehicle
from doorstep.plans.rules import EXTRACT_TIME, get_bonus_offers
from doorstep.scratch import new_scratch_path, short_lived_scratch
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import read_tables

HISTORY_SOURCES = (
    "visits",
    "visit_events",
    "contact_logs",
    "app_events",
    "accounts",
    "lookups",
    "helper_snapshots",
    "visit_records",
)
HISTORY_ORDER = ("visit_id", "event_inserted_at", "event_id")

# Distinguish rows with the same id and timestamp, from different sources or a redelivered tap.
_TIE_BREAK_COLUMNS = ("event_source", "action", "account_id", "helper_id")


def visit_history(
    visits: DataFrame,
    events: DataFrame,
    contacts: DataFrame,
    app_events: DataFrame,
    accounts: DataFrame,
    lookups: DataFrame,
    snapshots: DataFrame,
    visit_records: DataFrame,
    *,
    run_time: datetime,
    tap_names: Sequence[str] = event_log.LOGGED_TAPS,
    booked_after: datetime = event_log.BOOKED_AFTER,
) -> DataFrame:
    """Build the 29 history columns, with one row per event, matching vehicle version and bonus.

    Taps with a null timestamp sort last within their visit.
    """
    log = event_log.union_event_sources(events, contacts, app_events, tap_names)
    log = log.withColumn("untimed", isnull("inserted_at"))
    timeline = Timeline(
        log, ["visit_id"], ["untimed", "inserted_at", "event_id", *_TIE_BREAK_COLUMNS]
    )
    recent_visit_events = timeline.join(
        log, event_log.visits_booked_after(visits, booked_after), "left_semi"
    )
    enriched = timeline.distinct(
        extract_fields(recent_visit_events, CHANGE_FIELDS),
        enrich=lambda changes: flows.with_account_roles(
            changes, log, accounts, lookups
        ),
    )

    enriched = timeline.scan(
        enriched,
        **states.state_scans(),
        **states.transport_scans(),
        **states.schedule_scans(),
        **flows.actor_scans(),
        **flows.owner_scans(),
    ).withColumns(
        states.validity_columns(run_time)
        | states.transport_columns()
        | states.schedule_columns()
        | flows.actor_columns()
    )
    enriched = timeline.scan(
        enriched, scheduled_rank=states.schedule_rank(), flows_begun=flows.flows_begun()
    )
    enriched = with_bonus(
        flows.with_flow_owners(timeline, enriched),
        get_bonus_offers(visit_records),
        sample_from=log,
    )
    return with_vehicle(enriched, snapshots, "helper_id_of_flow", run_time).select(
        "visit_id",
        "event_id",
        "flow_rank",
        "helper_id_of_flow",
        "is_partner_handoff_flow",
        "helper_id_of_event",
        "action",
        "actor",
        "actor_id",
        "event_source",
        col("reason_code").alias("event_reason_code"),
        col("reason_description").alias("event_reason_description"),
        *states.at_and_after_column_names(
            "visit_status",
            "transpo",
            "favorite_helpers_only",
            "is_virtual",
            "scheduled_for",
        ),
        "scheduled_rank",
        "hrs_event_to_scheduled_for_at_event",
        "event_inserted_at",
        col("updated_at").alias("event_updated_at"),
        "event_valid_until",
        "vehicle_at_event",
        "priority_bonus_at_event",
    )


def visit_flow_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Rebuild and overwrite the visit history table, sorted by visit and time."""
    table = StoredTable(
        spark, target or new_scratch_path(spark, "visit_history"), HISTORY_ORDER
    )
    sources = read_tables(spark, data_dir, *HISTORY_SOURCES)
    with short_lived_scratch():
        table.replace(visit_history(*sources, run_time=run_time))
    return table.read()
