"""Current field values for each ticket, as map columns or pivoted into one wide row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from doorstep.operators.field_history import Field, build_field_maps, pivot_fields
from doorstep.plans.rules import filter_by_kind
from doorstep.scratch import new_scratch_path
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import read_tables

# Maps the ticket system's field ids to report columns.
TICKET_FIELDS = (
    Field("customfield_10050", "name", "client_name"),
    Field("customfield_10157", "name", "client_member_complaint_name"),
    Field("customfield_10247", "name", "program_name"),
    Field("customfield_10308", "name", "source_referrals"),
    Field("customfield_10326", "name", "send_to_client"),
    Field("customfield_10333", "name", "member_complaint_filed_on_behalf_of"),
    Field("customfield_10062", "value", "incident_date_time", "timestamp_ntz"),
    Field("customfield_10052", "value", "member_id"),
    Field("customfield_10051", "value", "member_name"),
    Field("customfield_10074", "value", "helper_name"),
    Field("customfield_10244", "value", "service_request_id"),
    Field("customfield_10095", "value", "entity_id"),
    Field("customfield_10160", "value", "complaint_resolution"),
    Field("customfield_10124", "value", "member_phone_number"),
    Field("customfield_10105", "value", "member_date_of_birth"),
    Field("customfield_10104", "value", "member_city_state"),
    Field("customfield_10041", "value", "time_to_resolution"),
    Field("customfield_10042", "value", "time_to_first_response"),
    Field("customfield_10317", "value", "visit_id"),
    Field("customfield_10079", "value", "due_date"),
    Field("customfield_10010", "value", "request_type"),
    Field("customfield_10004", "name", "impact"),
    Field("timeoriginalestimate", "value", "original_estimate_seconds"),
    Field("timespent", "value", "time_spent_seconds"),
    Field("customfield_10334", "name", "complaint_warm_transfer"),
    Field("customfield_10245", "name", "visit_type"),
    Field("customfield_10290", "name", "member_visit_type"),
)

# The field that holds the id of the member associated with a ticket.
MEMBER_FIELD_ID = next(
    field.field_id for field in TICKET_FIELDS if field.column == "entity_id"
)


def _get_active_entries(history: DataFrame) -> DataFrame:
    return history.filter("is_active").withColumn("field_id", trim("field_id"))


def _get_option_names(lookups: DataFrame) -> DataFrame:
    return filter_by_kind(lookups, "field_option").selectExpr("id as value", "name")


def get_member_locations(members: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the ``county``, ``state`` and county ``segmentation`` for each member ``id``."""
    counties = filter_by_kind(lookups, "county").selectExpr(
        "id as county_state", "name as segmentation"
    )
    member_locations = members.join(counties, "county_state", "left")
    return member_locations.select("id", "county", "state", "segmentation")


def pivot_tickets(
    history: DataFrame,
    lookups: DataFrame,
    members: DataFrame,
    fields: Sequence[Field] = TICKET_FIELDS,
) -> DataFrame:
    """Pivot the given fields into one row per ticket, adding priority and member location."""
    join_key_fields = [
        Field("priority", "value", "_priority"),
        Field(MEMBER_FIELD_ID, "value", "_member"),
    ]
    tickets = pivot_fields(
        _get_active_entries(history),
        "issue_id",
        _get_option_names(lookups),
        [*fields, *join_key_fields],
    )
    priorities = filter_by_kind(lookups, "priority").selectExpr(
        "id as _priority", "name as priority"
    )
    locations = get_member_locations(members, lookups).withColumnRenamed(
        "id", "_member"
    )
    return (
        tickets.join(priorities, "_priority", "left")
        .join(locations, "_member", "left")
        .select(
            "issue_id",
            *[field.column for field in fields],
            "priority",
            *locations.columns[1:],
        )
    )


def tickets_wide(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fields: Sequence[Field] = TICKET_FIELDS,
) -> DataFrame:
    """Pivot the given fields into one wide row per ticket and overwrite the target table."""
    sources = read_tables(spark, data_dir, "issue_field_history", "lookups", "members")
    table = StoredTable(spark, target or new_scratch_path(spark, "tickets_wide"))
    table.replace(pivot_tickets(*sources, fields))
    return table.read()


def ticket_field_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's current fields as two maps, so new fields need no schema change."""
    history, lookups = read_tables(spark, data_dir, "issue_field_history", "lookups")
    documents = build_field_maps(
        _get_active_entries(history), "issue_id", _get_option_names(lookups)
    )
    return documents.withColumnRenamed("entries", "active_rows")
