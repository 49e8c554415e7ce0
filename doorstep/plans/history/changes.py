"""Extract changed fields from the JSON payloads of visit events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from doorstep.operators.columns import PayloadField, extract_fields
from doorstep.operators.timeline import Timeline
from doorstep.sources.tables import read_table

AFTER = "data_after_change"
BEFORE = "data_before_change"

# The payload fields that the history jobs use.
CHANGE_FIELDS = (
    PayloadField(AFTER, "helper_id", "string", "helper_id_after"),
    PayloadField(BEFORE, "helper_id", "string", "helper_id_before"),
    PayloadField(AFTER, "visit_partner_id", "string", "visit_partner_id_after"),
    PayloadField(AFTER, "is_virtual", "boolean", "is_virtual_after"),
    PayloadField(AFTER, "state", "string", "state_after"),
    PayloadField(
        AFTER, "favorite_helpers_only", "boolean", "favorite_helpers_only_after"
    ),
    PayloadField(AFTER, "scheduled_for", "timestamp_ntz", "scheduled_for_after"),
    PayloadField(
        AFTER, "required_vehicle_type", "string", "required_vehicle_type_after"
    ),
    PayloadField(
        BEFORE, "required_vehicle_type", "string", "required_vehicle_type_before"
    ),
)


def event_position() -> Column:
    return struct("inserted_at", "event_id")


def clear_flag_payloads(events: DataFrame) -> DataFrame:
    """Null out flag payloads, which don't describe the visit, and rename ``id`` to ``event_id``."""
    describes_visit = ~col("action").eqNullSafe("flagged")
    payloads = {
        payload: when(describes_visit, col(payload)) for payload in (AFTER, BEFORE)
    }
    return events.withColumns(payloads).withColumnRenamed("id", "event_id")


def read_changes(events: DataFrame, *columns: str) -> DataFrame:
    """Select event id, visit id and time, plus the named event columns and ``CHANGE_FIELDS``."""
    fields = [field for field in CHANGE_FIELDS if field.column in columns]
    changes = extract_fields(clear_flag_payloads(events), fields)
    return changes.select("event_id", "visit_id", "inserted_at", *columns)


def read_deduplicated_changes(
    events: DataFrame, *columns: str
) -> tuple[Timeline, DataFrame]:
    """Return the visit timeline and the deduplicated output of ``read_changes``."""
    changes = read_changes(events, *columns)
    timeline = Timeline(changes, ["visit_id"], ["inserted_at", "event_id"])
    return timeline, timeline.distinct(changes)


def event_payload_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[PayloadField] = CHANGE_FIELDS
) -> DataFrame:
    """Extract the given payload fields from every visit event as typed columns."""
    events = clear_flag_payloads(read_table(spark, data_dir, "visit_events"))
    columns = [field.column for field in fields]
    return (
        extract_fields(events, fields)
        .select("event_id", "visit_id", *columns)
        .distinct()
    )
