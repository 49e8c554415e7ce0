"""Helper activity along GPS tracks, and driving compliance checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    nullif,
)

from doorstep.functions.aggregates import is_true
from doorstep.functions.payloads import json_text
from doorstep.functions.text import mask
from doorstep.operators.latest import latest_per_key
from doorstep.operators.timeline import last_known, running_count
from doorstep.plans.rules import (
    filter_completed_in_person,
    get_latest_records,
    filter_by_kind,
    has_reported_ride,
)
from doorstep.plans.tracking.phase_summary import total_meters
from doorstep.plans.tracking.tracks import build_steps_with_phase, build_tracks
from doorstep.scratch import materialize_if_needed
from doorstep.sources.tables import read_table, read_tables

ACTIVITY_SOURCES = (
    "visits",
    "visit_path_nodes",
    "visit_records",
    "accounts",
    "members",
    "lookups",
)
ACTIVITY_KEY = ("visit_id", "helper_id", "activity_type", "part_of_visit")

# Placeholder that masks licence numbers in reports.
_LICENCE_MASK = "Has DL"


def _licence_number() -> Column:
    return json_text("application_data", "applicant", "data", "drivers_license_number")


def _insurance_approved() -> Column:
    return (
        col("vehicle_insurance_approved_by_id").isNotNull().alias("insurance_approved")
    )


def _get_vehicle_tasks(lookups: DataFrame) -> DataFrame:
    tasks = filter_by_kind(lookups, "task").filter("requires_vehicle")
    return tasks.select(col("id").alias("task_id"), "requires_vehicle")


def get_driving_permissions(members: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return ``business_allows_driving`` per member: any of their policies allows vehicle tasks."""
    allowed = filter_by_kind(lookups, "allowed_task").join(
        _get_vehicle_tasks(lookups), "task_id", "left_semi"
    )
    for kind in ("business_policy", "business"):
        parent_ids = allowed.select(col("parent_id").alias("id"))
        allowed = filter_by_kind(lookups, kind).join(parent_ids, "id", "left_semi")
    businesses = allowed.select(
        col("id").alias("business_id"), lit(True).alias("allows")
    )
    return members.join(businesses, "business_id", "left").select(
        col("id").alias("member_id"), is_true("allows").alias("business_allows_driving")
    )


def get_helper_profiles(accounts: DataFrame) -> DataFrame:
    """Return each helper's vehicle, insurance and masked licence from their highest account id."""
    profiles = accounts.filter(col("helper_id").isNotNull()).select(
        "id",
        "helper_id",
        "vehicle",
        _insurance_approved(),
        mask(_licence_number(), _LICENCE_MASK).alias("dl_number"),
    )
    return latest_per_key(profiles, ["helper_id"], ["id"]).drop("id")


def _aggregate_activity(
    nodes: DataFrame, visits: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate steps by ``ACTIVITY_KEY``, pre-aggregating per account to reduce the join input."""
    aggregates = [
        F.sum("node_count").alias("node_count"),
        F.sum("seconds").alias("seconds"),
        total_meters(col("meters")).alias("meters"),
        F.min("first_node_inserted_at").alias("first_node_inserted_at"),
        F.max("last_node_inserted_at").alias("last_node_inserted_at"),
    ]
    node_columns = {
        "part_of_visit": col("phase"),
        "node_count": lit(1),
        "first_node_inserted_at": col("inserted_at"),
        "last_node_inserted_at": col("inserted_at"),
    }
    return (
        build_steps_with_phase(nodes, visits)
        .withColumns(node_columns)
        .groupBy("visit_id", "account_id", "activity_type", "part_of_visit")
        .agg(*aggregates)
        .join(
            accounts.select(col("id").alias("account_id"), "helper_id"),
            "account_id",
            "left",
        )
        .groupBy(*ACTIVITY_KEY)
        .agg(*aggregates)
    )


def build_activity_report(
    visits: DataFrame,
    nodes: DataFrame,
    records: DataFrame,
    accounts: DataFrame,
    members: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Compute time and distance per visit, helper, activity and phase, with driving attributes."""
    visits = filter_completed_in_person(visits).select(
        "visit_id", "member_id", "visit_distance"
    )
    task_counts = (
        filter_by_kind(records, "task")
        .join(_get_vehicle_tasks(lookups), "task_id", "left")
        .groupBy("visit_id")
        .agg(count("requires_vehicle").alias("tasks_requiring_vehicle"))
    )
    visit_attributes = (
        visits.join(get_driving_permissions(members, lookups), "member_id", "left")
        .join(task_counts, "visit_id", "left")
        .join(get_latest_records(records, "rating"), "visit_id", "left")
    )
    return (
        _aggregate_activity(nodes, visits, accounts)
        .join(visit_attributes, "visit_id")
        .join(materialize_if_needed(get_helper_profiles(accounts)), "helper_id", "left")
        .select(
            *ACTIVITY_KEY,
            "member_id",
            "node_count",
            "seconds",
            "meters",
            "first_node_inserted_at",
            "last_node_inserted_at",
            "visit_distance",
            "vehicle",
            "insurance_approved",
            "dl_number",
            "tasks_requiring_vehicle",
            "business_allows_driving",
            has_reported_ride("answers").alias("transpo_provided"),
        )
    )


def node_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity report for all dates: driving, walking and resting per visit phase."""
    return build_activity_report(*read_tables(spark, data_dir, *ACTIVITY_SOURCES))


def driving_compliance(
    spark: SparkSession, data_dir: str, min_nodes: int = 3
) -> DataFrame:
    """Check whether driving between visit start and completion was licensed, insured and allowed."""
    visits, nodes, accounts, members, lookups = read_tables(
        spark, data_dir, "visits", "visit_path_nodes", "accounts", "members", "lookups"
    )
    visit_intervals = filter_completed_in_person(visits).select(
        "visit_id", "member_id", "started_at", "completed_at"
    )
    driving_nodes = nodes.filter(
        (col("activity_type") == "in_vehicle") & isnotnull("account_id")
    )
    driver_credentials = accounts.select(
        col("id").alias("account_id"),
        _licence_number().isNotNull().alias("has_licence"),
        _insurance_approved(),
    )
    compliance_cols = ["has_licence", "insurance_approved", "business_allows_driving"]
    return (
        build_tracks(driving_nodes)
        .join(driving_nodes, visit_intervals)
        .filter(col("inserted_at").between(col("started_at"), col("completed_at")))
        .groupBy("visit_id", "account_id", "member_id")
        .agg(count("*").alias("driving_nodes"))
        .filter(col("driving_nodes") >= min_nodes)
        .join(driver_credentials, "account_id", "left")
        .join(get_driving_permissions(members, lookups), "member_id", "left")
        .fillna(False, compliance_cols)
        .select("visit_id", "account_id", "driving_nodes", *compliance_cols)
        .withColumn("compliant", least(*compliance_cols))
    )


def activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track into segments of consecutive nodes with the same activity.

    Unknown activities are forward-filled; leading unknown nodes belong to the first segment.
    """
    nodes = read_table(spark, data_dir, "visit_path_nodes")
    tracks = build_tracks(nodes)
    nodes = nodes.withColumn("known", nullif("activity_type", lit("unknown")))
    nodes = tracks.scan(nodes, known_before=last_known("known", inclusive=False))
    nodes = tracks.scan(
        nodes, changes=running_count(col("known") != col("known_before"))
    )
    return nodes.groupBy("visit_id", (col("changes") + 1).alias("segment_number")).agg(
        coalesce(F.max("known"), lit("unknown")).alias("activity_type"),
        F.min("inserted_at").alias("started_at"),
        F.max("inserted_at").alias("ended_at"),
        count("*").alias("node_count"),
        count_if(col("known").isNull()).alias("filled_nodes"),
    )
