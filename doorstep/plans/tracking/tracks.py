"""Visit tracks: ordered GPS nodes, step metrics between them and phase classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from doorstep.functions.geo import clockwise_angle, geodesic_meters
from doorstep.functions.times import seconds_between
from doorstep.operators.timeline import (
    Scan,
    Timeline,
    key_max,
    key_sum,
    previous,
    row_number,
)
from doorstep.sources.tables import read_table

# Node types the app sends when the helper departs, arrives and completes the visit.
MARKER_TYPES = ("commute", "start", "complete")


def build_tracks(nodes: DataFrame) -> Timeline:
    return Timeline(nodes, ["visit_id"], ["inserted_at", "id"])


def has_coordinates() -> Column:
    return col("lon").isNotNull() & col("lat").isNotNull()


def is_at_origin() -> Column:
    """Check for coordinates of (0, 0), which devices report when they have no GPS fix."""
    return (col("lon") == 0) & (col("lat") == 0)


def when_marker(marker: str, column: str) -> Column:
    """Return the column's value for nodes of the given marker type, and null otherwise."""
    return when(col("type") == marker, col(column))


def previous_node_scans() -> dict[str, Scan]:
    return {
        "previous_at": previous("inserted_at"),
        "previous_lon": previous("lon"),
        "previous_lat": previous("lat"),
    }


def step_meters(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the step distance used by all reports: geodesic metres, rounded to the millimetre."""
    return floor(geodesic_meters(lon1, lat1, lon2, lat2) * 1000 + 0.5) / 1000


def with_step_metrics(
    tracks: Timeline, nodes: DataFrame, **extra_scans: Scan
) -> DataFrame:
    """Add ``seconds`` and ``meters`` from the previous node, plus a column per extra scan."""
    return tracks.scan(nodes, **previous_node_scans(), **extra_scans).withColumns(
        {
            "seconds": seconds_between("previous_at", "inserted_at"),
            "meters": step_meters("previous_lon", "previous_lat", "lon", "lat"),
        }
    )


def with_time_gaps(nodes: DataFrame) -> DataFrame:
    """Add ``previous_at`` and the elapsed ``seconds``, dropping each visit's first node."""
    return (
        build_tracks(nodes)
        .scan(nodes, previous_at=previous("inserted_at"))
        .filter(col("previous_at").isNotNull())
        .withColumn("seconds", seconds_between("previous_at", "inserted_at"))
    )


def marker_time_scans() -> dict[str, Scan]:
    """Return scans that add a visit's ``commute_at``, ``start_at`` and ``complete_at`` to nodes."""
    return {
        f"{marker}_at": key_max(when_marker(marker, "inserted_at"))
        for marker in MARKER_TYPES
    }


def classify_phase(
    time_column: str,
    commute: str = "commute_at",
    start: str = "start_at",
    complete: str = "complete_at",
    *,
    through_complete: bool = True,
) -> Column:
    """Return the first phase that matches a timestamp, skipping null boundaries."""
    event_time = col(time_column)
    in_visit = (
        event_time <= col(complete) if through_complete else event_time < col(complete)
    )
    return (
        when(event_time < col(commute), "pre_commute")
        .when(event_time < col(start), "commute")
        .when(in_visit, "visit")
        .otherwise("post_visit")
    )


def build_steps_with_phase(nodes: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the given visits' nodes with ``number``, step metrics, marker times and ``phase``.

    The semi join and all added columns share one shuffle and one sort of the nodes.
    """
    tracks = build_tracks(nodes)
    nodes = tracks.join(nodes, visits.select("visit_id"), "left_semi")
    steps = with_step_metrics(tracks, nodes, number=row_number(), **marker_time_scans())
    return steps.withColumn("phase", classify_phase("inserted_at"))


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each GPS node's track index and its time, distance and angle from the previous node.

    The angle is measured at the node, clockwise from the meridian to the direction of the previous
    node, so 0 is a step due north or south.
    """
    nodes = read_table(spark, data_dir, "visit_path_nodes")
    steps = with_step_metrics(
        build_tracks(nodes), nodes, number=row_number(), total=key_sum(lit(1))
    )
    angle = clockwise_angle(
        ("lon", "previous_lat"), ("lon", "lat"), ("previous_lon", "previous_lat")
    )
    return steps.select(
        col("id").alias("node_id"),
        "visit_id",
        col("number").alias("first_node"),
        (col("total") - col("number") + 1).alias("last_node"),
        col("seconds").alias("seconds_between_nodes"),
        col("meters").alias("meters_between_nodes"),
        angle.alias("angle_between_nodes"),
    )
