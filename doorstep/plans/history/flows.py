"""Attribute each visit event to an actor and a flow.

A flow is one engagement of a helper or partner (the flow's owner). A new flow starts when the owner
changes or when the visit transitions from pending to accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from doorstep.functions.aggregates import is_true
from doorstep.operators.slices import KeySlices
from doorstep.operators.timeline import (
    Scan,
    Timeline,
    last_known,
    next_known,
    running_count,
)
from doorstep.plans.history.changes import read_deduplicated_changes
from doorstep.plans.history.states import forward_fill_scans
from doorstep.plans.rules import get_account_roles, filter_by_kind
from doorstep.sources.tables import read_tables

_HANDOFF = "partner_handoff"
_RESCHEDULE_ACTIONS = ("rescheduled", "visit_reschedule_ivr")
_ROLE_COLUMNS = ("bot", "is_admin", "account_helper_id")


def with_account_roles(
    events: DataFrame, sample_from: DataFrame, accounts: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Add the ``_ROLE_COLUMNS`` of each event's account.

    Bots and null account ids are hot keys, detected in ``sample_from``, the source of the events.
    """
    bots = filter_by_kind(lookups, "bot").selectExpr(
        "id as account_id", "struct(name) as bot"
    )
    account_slices = KeySlices(sample_from, ["account_id"], ["inserted_at", "visit_id"])
    for dimension in (bots, get_account_roles(accounts)):
        events = account_slices.join(events, dimension, "left")
    return events.drop(account_slices.column)


def actor_scans() -> dict[str, Scan]:
    return {"current_helper_id": last_known("helper_id_after")}


def actor_columns() -> dict[str, Column]:
    user_role = (
        when(col("is_admin"), "admin")
        .when(col("account_helper_id") == col("current_helper_id"), "helper")
        .otherwise("other")
    )
    return {"actor_id": col("account_id"), "actor": coalesce("bot.name", user_role)}


def owner_scans() -> dict[str, Scan | Column]:
    def build_owner(id_col: str, is_partner: bool) -> Column:
        owner_struct = struct(
            col(id_col).alias("id"), lit(is_partner).alias("is_partner")
        )
        return when(col(id_col).isNotNull(), owner_struct)

    partner = when(
        col("action") == _HANDOFF, build_owner("visit_partner_id_after", True)
    )
    return forward_fill_scans(
        "owner", coalesce(build_owner("helper_id_after", False), partner)
    )


def _was_pending() -> Column:
    return col("visit_status_at_event") == "pending"


def flows_begun() -> Scan:
    is_acceptance = _was_pending() & (col("visit_status_after_event") == "accepted")
    return running_count(
        ~col("owner_at_event").eqNullSafe(col("owner_after_event")) | is_acceptance
    )


def with_flow_owners(timeline: Timeline, events: DataFrame) -> DataFrame:
    """Add ``flow_rank``, the flow's owner and the helper associated with each event.

    A preferred helper may reschedule a pending visit before accepting it. These early reschedules
    come from an account with no role on the visit yet, and are attributed to the next flow.
    """
    action = col("action")
    has_no_role = isnull("bot") & (col("actor") == "other")
    is_early_reschedule = (
        action.isin(*_RESCHEDULE_ACTIONS) & _was_pending() & has_no_role
    )
    events = events.withColumn(
        "flow_rank", col("flows_begun") + is_true(is_early_reschedule).cast("int")
    )

    payload_helper_id = coalesce("helper_id_after", "helper_id_before")
    owner_fills, owner = _fill_within_flow(
        "flow_owner", next_known, col("owner_after_event")
    )
    helper_fills, helper_id = _fill_within_flow(
        "flow_helper", last_known, payload_helper_id
    )
    is_partner_event = is_true(owner.is_partner) | is_true(action == _HANDOFF)
    return timeline.scan(events, **owner_fills, **helper_fills).withColumns(
        {
            "helper_id_of_flow": when(~owner.is_partner, owner.id),
            "is_partner_handoff_flow": owner.is_partner,
            "helper_id_of_event": when(~is_partner_event, helper_id),
        }
    )


def _fill_within_flow(
    prefix: str, fill: Callable[[Column], Scan], value: Column
) -> tuple[dict[str, Scan], Column]:
    """Return the scans and result column for a fill that does not cross flow boundaries.

    Early reschedules can only interleave a flow with the next one. The nearest value among flows of
    the same parity is therefore from the same flow, if it has one, so the visit's order suffices.
    """
    rank = col("flow_rank")
    tagged = when(value.isNotNull(), struct(rank, value.alias("value")))
    scans = {
        f"{prefix}_{parity}": fill(when(rank % 2 == parity, tagged))
        for parity in (0, 1)
    }
    same_flow_values = [
        when(col(name).flow_rank == rank, col(name).value) for name in scans
    ]
    return scans, coalesce(*same_flow_values)


def event_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visit event's actor as a named bot, an admin, the visit's helper or other."""
    events, *role_tables = read_tables(
        spark, data_dir, "visit_events", "accounts", "lookups"
    )
    timeline, changes = read_deduplicated_changes(
        events, "account_id", "helper_id_after"
    )
    return (
        with_account_roles(
            timeline.scan(changes, **actor_scans()), events, *role_tables
        )
        .withColumns(actor_columns())
        .select("event_id", "visit_id", "actor_id", "current_helper_id", "actor")
    )


def helper_flow_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit event with its flow and the helper or partner who owned that flow."""
    events, *role_tables = read_tables(
        spark, data_dir, "visit_events", "accounts", "lookups"
    )
    # Roles only matter for the few reschedule events, so only those are joined to accounts.
    is_reschedule = is_true(col("action").isin(*_RESCHEDULE_ACTIONS))
    reschedules = events.filter(is_reschedule)
    other_events = events.filter(~is_reschedule)
    events = with_account_roles(reschedules, reschedules, *role_tables).unionByName(
        other_events, allowMissingColumns=True
    )

    id_cols = (
        "helper_id_after",
        "helper_id_before",
        "visit_partner_id_after",
        "account_id",
    )
    timeline, changes = read_deduplicated_changes(
        events, "action", "state_after", *id_cols, *_ROLE_COLUMNS
    )
    changes = timeline.scan(
        changes,
        **actor_scans(),
        **owner_scans(),
        **forward_fill_scans("visit_status", "state_after"),
    )
    changes = timeline.scan(
        changes.withColumns(actor_columns()), flows_begun=flows_begun()
    )
    return with_flow_owners(timeline, changes).select(
        "event_id",
        "visit_id",
        "flow_rank",
        "helper_id_of_flow",
        "is_partner_handoff_flow",
        "helper_id_of_event",
    )
