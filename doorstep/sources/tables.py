"""The service's source tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep import files

SCHEMAS = {
    "visits": """
        id string, helper_id string, member_id string, scheduled_for timestamp_ntz,
        associate_type string, state string, is_virtual boolean, commute_started_at timestamp_ntz,
        started_at timestamp_ntz, completed_at timestamp_ntz, observed_duration_mins double,
        visit_distance double, inserted_at timestamp_ntz, updated_at timestamp_ntz""",
    "visit_path_nodes": """
        id bigint, visit_id string, account_id string, inserted_at timestamp_ntz,
        updated_at timestamp_ntz, lon double, lat double, type string, odometer double,
        accuracy double, is_moving boolean, speed double, speed_accuracy double,
        activity_type string, activity_confidence double""",
    "visit_events": """
        id string, visit_id string, account_id string, helper_id string, action string,
        reason_code string, reason_description string, inserted_at timestamp_ntz,
        updated_at timestamp_ntz, data_after_change string, data_before_change string""",
    "contact_logs": """
        id string, source_table string, visit_id string, type string, recipient string,
        notification_name string, creator_id string, content string, status string, params string,
        inserted_at timestamp_ntz, updated_at timestamp_ntz""",
    "app_events": """
        id string, event_name string, visit_id string, user_id string,
        context_traits_helper_id string, context_device string, latitude double, longitude double,
        latency_ms bigint, original_timestamp timestamp_ntz, sent_at timestamp_ntz,
        event_timestamp timestamp_ntz, received_at timestamp_ntz""",
    "visit_records": """
        id bigint, kind string, visit_id string, inserted_at timestamp_ntz, visit_distance double,
        commute_miles_one_way double, from_location_type string, additional_tasks_completed string,
        task_id string, amount_in_cents bigint, valid_until timestamp_ntz""",
    "accounts": """
        id string, permissions string, helper_id string, vehicle string, application_data string,
        vehicle_insurance_approved_by_id string""",
    "helper_snapshots": """
        helper_id string, vehicle string, valid_from timestamp_ntz, valid_to timestamp_ntz""",
    "members": """
        id string, status string, business_id string, organization_name string, state string,
        county string, county_state string, favorite_helpers
        array<struct<helper_id string, valid_from timestamp_ntz, valid_to timestamp_ntz>>""",
    "member_status_log": """
        id bigint, member_id string, old_status string, new_status string,
        inserted_at timestamp_ntz""",
    "issue_field_history": """
        issue_id bigint, field_id string, value string, is_active boolean,
        updated_at timestamp_ntz""",
    "lookups": """
        id string, kind string, name string, parent_id string, task_id string,
        requires_vehicle boolean""",
}


class SchemaError(ValueError):
    """Raised when a required column is missing from a stored table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_relation(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a SQL relation over a table's files, valid in any session or working directory."""
    return files.parquet_relation_sql(
        files.qualify_path(spark, table_path(data_dir, name))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def check_schema(
    spark: SparkSession, data_dir: str, name: str, required_columns: Collection[str]
) -> None:
    """Raise ``SchemaError`` if a required column is missing or differs from its declared type."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    errors = []
    for column in required_columns:
        expected = declared_schema[column].dataType.simpleString()
        if actual_types.get(column) != expected:
            errors.append(
                f"{column} should be {expected} but is {actual_types.get(column, 'missing')}"
            )
    if errors:
        raise SchemaError(f"table {name}: " + "; ".join(errors))


def query_sources(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query with the source tables registered as temporary views.

    Named parameters such as ``:cutoff`` are bound from ``values`` and are never interpreted as
    SQL.
    """
    for entry in files.list_names(spark, data_dir):
        name = entry.removesuffix(".parquet")
        if name in SCHEMAS:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    try:
        return spark.sql(sql, args=dict(values or {}))
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise ValueError(f"the placeholder :{name} has no value") from error
