"""Geospatial analysis of tracks: stop detection, path simplification and location clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, row_number

from doorstep.functions.times import minutes_between
from doorstep.operators.density import density_clusters
from doorstep.operators.latest import latest_per_key
from doorstep.operators.paths import anchored_runs, simplify_paths
from doorstep.plans.tracking.tracks import is_at_origin, has_coordinates, build_tracks
from doorstep.scratch import materialize_if_needed
from doorstep.sources.tables import read_table


def _read_located_nodes(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    nodes = read_table(spark, data_dir, "visit_path_nodes").filter(has_coordinates())
    return nodes.select("id", "visit_id", "inserted_at", "lon", "lat", *extra_cols)


def track_stops(
    spark: SparkSession,
    data_dir: str,
    radius_meters: float = 150.0,
    min_minutes: float = 10.0,
) -> DataFrame:
    """Detect stops where a helper stayed near one location for at least ``min_minutes``.

    Each track is split into runs. A run ends when a node falls outside ``radius_meters`` of its
    first (anchor) node.
    """
    nodes = _read_located_nodes(spark, data_dir)
    is_stop = minutes_between("inserted_at", "until") >= min_minutes
    stops = anchored_runs(build_tracks(nodes), nodes, radius_meters, wanted=is_stop)
    # Window partitions stay small: stops cannot overlap, so at the default minimum duration a
    # visit has at most 144 per day regardless of its node count.
    arrival_window = Window.partitionBy("visit_id").orderBy("inserted_at", "id")
    return stops.select(
        "visit_id",
        row_number().over(arrival_window).cast("long").alias("stop_number"),
        col("id").alias("anchor_node_id"),
        "lon",
        "lat",
        col("inserted_at").alias("arrived_at"),
        col("until").alias("left_at"),
        col("points").alias("node_count"),
    )


def track_simplification(
    spark: SparkSession, data_dir: str, tolerance_degrees: float = 0.0005
) -> DataFrame:
    """Simplify each track to within ``tolerance_degrees``, always keeping its marker nodes."""
    nodes = _read_located_nodes(spark, data_dir, "type")
    simplified = simplify_paths(
        build_tracks(nodes), nodes, tolerance_degrees, col("type").isNotNull()
    )
    return simplified.drop("type").withColumnRenamed("id", "node_id")


def visit_place_clusters(
    spark: SparkSession, data_dir: str, radius_meters: float = 30.0, min_visits: int = 4
) -> DataFrame:
    """Find frequently visited homes and buildings by clustering visit start locations."""
    start_nodes = _read_located_nodes(spark, data_dir, "type").filter(
        (col("type") == "start") & ~is_at_origin()
    )
    points = latest_per_key(start_nodes, ["visit_id"], ["inserted_at", "id"])
    clustered = density_clusters(points, "visit_id", radius_meters, min_visits)
    clustered = materialize_if_needed(
        clustered.withColumnRenamed("cluster", "place_id")
    )
    cluster_sizes = materialize_if_needed(
        clustered.groupBy("place_id").agg(count("*").alias("place_visits"))
    )
    return clustered.join(cluster_sizes, "place_id", "left").select(
        "visit_id", "is_core", "place_id", "place_visits"
    )
