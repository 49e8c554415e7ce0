"""Visit milestones (commute, start and completion), derived from track markers and click events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullifzero, when

from doorstep.functions.aggregates import is_true, share
from doorstep.functions.geo import miles
from doorstep.functions.times import day_of, tenths_of_minutes_between
from doorstep.operators.latest import latest_per_key
from doorstep.plans.rules import (
    get_account_roles,
    filter_completed_in_person,
    get_latest_records,
)
from doorstep.plans.tracking.tracks import (
    MARKER_TYPES,
    marker_time_scans,
    when_marker,
    classify_phase,
    build_tracks,
)
from doorstep.sources.tables import read_tables

# Maps each milestone click to its event action.
_CLICK_ACTIONS = {
    "commute_started": "commute_started",
    "visit_started": "started",
    "visit_completed": "completed",
}


def marker_aggregates() -> list[Column]:
    """Build node count, latest time and max odometer aggregates per marker type; null if absent."""
    return [
        aggregate
        for marker in MARKER_TYPES
        for aggregate in (
            nullifzero(count(when_marker(marker, "type"))).alias(f"{marker}_nodes"),
            F.max(when_marker(marker, "inserted_at")).alias(f"{marker}_node_at"),
            F.max(when_marker(marker, "odometer")).alias(f"{marker}_odometer"),
        )
    ]


def mileage_columns() -> dict[str, Column]:
    """Build odometer and app mileage columns from the marker aggregates and latest records."""
    return {
        "commute_miles_odometer": miles(
            col("start_odometer") - col("commute_odometer")
        ),
        "in_visit_miles_odometer": miles(
            col("complete_odometer") - col("start_odometer")
        ),
        "commute_miles_app_calc": col("commute_miles"),
        "in_visit_miles_app_calc": miles("path_meters"),
    }


def _filter_click_events(events: DataFrame) -> DataFrame:
    return events.filter(col("action").isin(*_CLICK_ACTIONS.values()))


def _click_aggregates(value: Column, suffix: str) -> list[Column]:
    return [
        F.max(when(col("action") == action, value)).alias(f"{click}_{suffix}")
        for click, action in _CLICK_ACTIONS.items()
    ]


def visit_click_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed visit's latest click time and admin intervention flag per milestone."""
    visits, events, accounts = read_tables(
        spark, data_dir, "visits", "visit_events", "accounts"
    )
    clicks = (
        latest_per_key(
            _filter_click_events(events), ["visit_id", "action"], ["inserted_at", "id"]
        )
        .join(get_account_roles(accounts).filter("is_admin"), "account_id", "left")
        .groupBy("visit_id")
        .agg(
            *_click_aggregates(col("inserted_at"), "at"),
            *_click_aggregates(is_true("is_admin"), "intervention"),
            F.max("is_admin").alias("by_admin"),
        )
    )

    def duration_minutes(start: str, end: str) -> Column:
        return tenths_of_minutes_between(f"{start}_at", f"{end}_at") / 10

    return (
        filter_completed_in_person(visits)
        .select("visit_id")
        .join(clicks, "visit_id", "left")
        .select(
            "visit_id",
            *[
                f"{click}_{suffix}"
                for click in _CLICK_ACTIONS
                for suffix in ("at", "intervention")
            ],
            is_true("by_admin").alias("intervention"),
            duration_minutes("commute_started", "visit_started").alias(
                "commute_minutes"
            ),
            duration_minutes("visit_started", "visit_completed").alias("visit_minutes"),
        )
    )


def visit_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone odometer mileage and app-calculated mileage for each completed visit."""
    visits, nodes, records = read_tables(
        spark, data_dir, "visits", "visit_path_nodes", "visit_records"
    )
    marker_nodes = nodes.filter(col("type").isin(*MARKER_TYPES))
    marker_stats = marker_nodes.groupBy("visit_id").agg(*marker_aggregates())
    return (
        filter_completed_in_person(visits)
        .select("visit_id")
        .join(marker_stats, "visit_id", "left")
        .join(get_latest_records(records, "path", "map_distance"), "visit_id", "left")
        .withColumns(mileage_columns())
        .drop("path_meters", "commute_miles")
    )


def node_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each node's phase by click times and by track markers, and flag if they agree."""
    visits, nodes, events = read_tables(
        spark, data_dir, "visits", "visit_path_nodes", "visit_events"
    )
    clicks = (
        _filter_click_events(events)
        .groupBy("visit_id")
        .agg(*_click_aggregates(col("inserted_at"), "at"))
    )
    visit_clicks = (
        filter_completed_in_person(visits)
        .select("visit_id")
        .join(clicks, "visit_id", "left")
    )
    click_time_cols = [f"{click}_at" for click in _CLICK_ACTIONS]
    click_phase = classify_phase(
        "inserted_at", *click_time_cols, through_complete=False
    )
    tracks = build_tracks(nodes)
    # The join reuses the scan's sort order, so nodes are sorted once, before click times are added.
    return (
        tracks.join(tracks.scan(nodes, **marker_time_scans()), visit_clicks)
        .select(
            col("id").alias("node_id"),
            "visit_id",
            click_phase.alias("click_phase"),
            classify_phase("inserted_at").alias("marker_phase"),
        )
        .withColumn("phases_agree", col("click_phase") == col("marker_phase"))
    )


def marker_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of completed in-person visits with each track marker, by scheduled date."""
    visits, nodes = read_tables(spark, data_dir, "visits", "visit_path_nodes")
    marker_times = nodes.groupBy("visit_id").agg(
        lit(True).alias("tracked"),
        *[
            F.max(when_marker(marker, "inserted_at")).alias(marker)
            for marker in MARKER_TYPES
        ],
    )
    commute, start, complete = map(col, MARKER_TYPES)
    has_all_markers = commute.isNotNull() & start.isNotNull() & complete.isNotNull()
    return (
        filter_completed_in_person(visits)
        .join(marker_times, "visit_id", "left")
        .groupBy(day_of("scheduled_for").alias("scheduled_date"))
        .agg(
            count("*").alias("visit_count"),
            share("tracked").alias("share_tracked"),
            *[
                share(col(marker).isNotNull()).alias(f"share_{marker}")
                for marker in MARKER_TYPES
            ],
            share(has_all_markers).alias("share_all_markers"),
            share(start.between(commute, complete)).alias("share_in_order"),
        )
    )
