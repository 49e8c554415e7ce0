"""Tracking quality checks: gaps, GPS spikes, late nodes and devices with poor coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    rint,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from doorstep.functions.aggregates import is_true
from doorstep.functions.geo import great_circle_meters
from doorstep.functions.times import seconds_between, week_start
from doorstep.operators.as_of import as_of_join
from doorstep.operators.timeline import (
    Timeline,
    following,
    last_known,
    next_known,
    previous,
)
from doorstep.plans.rules import filter_completed_in_person
from doorstep.plans.tracking.tracks import (
    is_at_origin,
    has_coordinates,
    build_tracks,
    with_time_gaps,
)
from doorstep.scratch import materialize_if_needed
from doorstep.sources.tables import read_table, read_tables

# An interval between consecutive nodes longer than this counts as a tracking dropout.
GAP_THRESHOLD_SECONDS = 300

_SLOT_SECONDS = 300
_POOR_COVERAGE_THRESHOLD = 0.5


def track_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that exceed both ``GAP_THRESHOLD_SECONDS`` and their visit's Tukey outer fence."""
    gaps = with_time_gaps(read_table(spark, data_dir, "visit_path_nodes"))
    # Quartiles of whole microseconds are exact, so rounding cannot flag a gap equal to the fence.
    quartiles = percentile(rint(col("seconds") * 1e6), [0.25, 0.75])
    upper_fence = (quartiles[1] + 3 * (quartiles[1] - quartiles[0])) / 1e6
    # Safe to collect: a track has at most 288 long gaps per day, regardless of its node count.
    gap_struct = struct(
        col("id").alias("node_id"),
        col("previous_at").alias("gap_start"),
        col("inserted_at").alias("gap_end"),
        col("seconds").alias("gap_seconds"),
    )
    long_gaps = collect_list(when(col("seconds") > GAP_THRESHOLD_SECONDS, gap_struct))
    return (
        gaps.groupBy("visit_id")
        .agg(upper_fence.alias("fence_seconds"), long_gaps.alias("silences"))
        .select("visit_id", "fence_seconds", inline("silences"))
        .filter(col("gap_seconds") > col("fence_seconds"))
        .select(
            "node_id",
            "visit_id",
            "gap_start",
            "gap_end",
            "gap_seconds",
            "fence_seconds",
        )
    )


def nodes_after_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each completed visit's nodes that were recorded or only delivered after completion."""
    visits, nodes = read_tables(spark, data_dir, "visits", "visit_path_nodes")
    completed_visits = visits.select(
        col("id").alias("visit_id"), "completed_at"
    ).dropna()
    recorded_after = col("inserted_at") > col("completed_at")
    delivered_after = ~recorded_after & (col("updated_at") > col("completed_at"))
    overrun = seconds_between("completed_at", F.max("inserted_at"))
    return (
        build_tracks(nodes)
        .join(nodes, completed_visits)
        .groupBy("visit_id", "completed_at")
        .agg(
            count("*").alias("nodes_count"),
            count_if(recorded_after).alias("recorded_after"),
            count_if(delivered_after).alias("delivered_after"),
            greatest(overrun, lit(0.0)).alias("overrun_seconds"),
            F.max(seconds_between("inserted_at", "updated_at")).alias(
                "max_delay_seconds"
            ),
        )
        .drop("completed_at")
    )


def helper_tracking_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each helper's weekly tracking coverage alongside the previous week's.

    Coverage is the fraction of a visit's five-minute slots that contain a GPS position.
    """
    visits, nodes = read_tables(spark, data_dir, "visits", "visit_path_nodes")
    started, completed, recorded = map(
        col, ("started_at", "completed_at", "inserted_at")
    )
    visit_intervals = (
        filter_completed_in_person(visits)
        .filter(col("helper_id").isNotNull() & (started < completed))
        .select("visit_id", "helper_id", started, completed)
    )
    slot = floor(seconds_between(started, recorded) / _SLOT_SECONDS)
    covered_slots = (
        build_tracks(nodes)
        .join(nodes.filter(has_coordinates()), visit_intervals)
        .filter((started <= recorded) & (recorded < completed))
        .groupBy("visit_id")
        .agg(count_distinct(slot).alias("filled"))
    )
    coverage = zeroifnull("filled") / ceil(
        seconds_between(started, completed) / _SLOT_SECONDS
    )
    week_window = Window.partitionBy("helper_id").orderBy(unix_date("week_date"))
    return (
        visit_intervals.join(covered_slots, "visit_id", "left")
        .groupBy("helper_id", week_start(started).alias("week_date"))
        .agg(
            count("*").alias("visit_count"),
            avg(coverage).alias("mean_coverage"),
            count_if(coverage == 0).alias("untracked_visits"),
            count_if(coverage < _POOR_COVERAGE_THRESHOLD).alias("poor_visits"),
        )
        .withColumn(
            "previous_mean_coverage",
            F.max("mean_coverage").over(week_window.rangeBetween(-7, -7)),
        )
    )


def _distance_meters(origin: str, destination: str) -> Column:
    return great_circle_meters(
        f"{origin}.lon", f"{origin}.lat", f"{destination}.lon", f"{destination}.lat"
    )


def track_spike_cleaning(
    spark: SparkSession,
    data_dir: str,
    max_accuracy: float = 100.0,
    max_speed: float = 60.0,
) -> DataFrame:
    """Compute distance per visit and device, before and after removing poor fixes and GPS spikes.

    A fix is poor if its accuracy is worse than ``max_accuracy`` metres or it lies at (0, 0). A
    remaining fix is a spike if its inbound and outbound speeds both exceed ``max_speed`` (m/s).
    """
    nodes = read_table(spark, data_dir, "visit_path_nodes").filter(has_coordinates())
    tracks = Timeline(nodes, ["visit_id", "account_id"], ["inserted_at", "id"])
    fix = col("fix")
    is_poor = col("poor")
    is_spike = col("spike")

    def exceeds_max_speed(origin: str, destination: str) -> Column:
        seconds = seconds_between(f"{origin}.inserted_at", f"{destination}.inserted_at")
        return _distance_meters(origin, destination) > max_speed * greatest(
            seconds, lit(1.0)
        )

    nodes = nodes.withColumns(
        {
            "fix": struct("lon", "lat", "inserted_at"),
            "poor": is_true(col("accuracy") > max_accuracy) | is_at_origin(),
        }
    )
    nodes = tracks.scan(
        nodes,
        raw_before=previous(fix),
        good_before=last_known(when(~is_poor, fix), inclusive=False),
        good_after=next_known(when(~is_poor, fix), inclusive=False),
    )
    is_outlier = exceeds_max_speed("good_before", "fix") & exceeds_max_speed(
        "fix", "good_after"
    )
    nodes = nodes.withColumn("spike", ~is_poor & is_true(is_outlier))
    is_valid = ~is_poor & ~is_spike
    nodes = tracks.scan(
        nodes, kept_before=last_known(when(is_valid, fix), inclusive=False)
    )
    return nodes.groupBy("visit_id", "account_id").agg(
        count("*").alias("node_count"),
        count_if(is_poor).alias("poor_nodes"),
        count_if(is_spike).alias("spike_nodes"),
        zeroifnull(F.sum(_distance_meters("raw_before", "fix"))).alias("raw_meters"),
        zeroifnull(F.sum(when(is_valid, _distance_meters("kept_before", "fix")))).alias(
            "clean_meters"
        ),
    )


def click_position_check(
    spark: SparkSession, data_dir: str, max_offset_seconds: float = 300.0
) -> DataFrame:
    """Compute the distance from each app tap's position to the visit's node nearest in time."""
    app_events, nodes = read_tables(spark, data_dir, "app_events", "visit_path_nodes")
    taps = app_events.select(
        col("id").alias("event_id"),
        "visit_id",
        col("event_timestamp").alias("at"),
        "longitude",
        "latitude",
    )
    gps_fixes = nodes.filter(has_coordinates()).select(
        "visit_id", col("inserted_at").alias("at"), "id", "lon", "lat"
    )
    matched = as_of_join(
        materialize_if_needed(taps.dropna().distinct()),
        gps_fixes,
        ["visit_id"],
        "at",
        tie_break=["id"],
        first_of_ties=True,
    )
    prev_gap = seconds_between("before.at", "at")
    next_gap = seconds_between("at", "after.at")
    nearest = when(
        prev_gap <= least(next_gap, lit(max_offset_seconds)), col("before")
    ).when(next_gap <= max_offset_seconds, col("after"))
    return matched.withColumn("node", nearest).select(
        "event_id",
        "visit_id",
        col("node.id").alias("node_id"),
        seconds_between("at", "node.at").alias("offset_seconds"),
        great_circle_meters("longitude", "latitude", "node.lon", "node.lat").alias(
            "meters"
        ),
    )


def tracking_dead_zones(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 50
) -> DataFrame:
    """Find grid cells where tracking dropped out while driving, with dropout counts and rates."""
    nodes = read_table(spark, data_dir, "visit_path_nodes")
    next_gap = seconds_between("inserted_at", "next_at")
    cell_columns = [
        floor(col("lon") * cells_per_degree).alias("cell_x"),
        floor(col("lat") * cells_per_degree).alias("cell_y"),
    ]
    per_visit = (
        build_tracks(nodes)
        .scan(nodes, next_at=following("inserted_at"))
        .filter(
            (col("activity_type") == "in_vehicle")
            & has_coordinates()
            & next_gap.isNotNull()
        )
        .groupBy("visit_id", *cell_columns)
        .agg(
            count("*").alias("nodes"),
            count_if(next_gap > GAP_THRESHOLD_SECONDS).alias("silences"),
            F.max(next_gap).alias("longest_wait"),
        )
    )
    return (
        per_visit.groupBy("cell_x", "cell_y")
        .agg(
            F.sum("nodes").alias("driving_nodes"),
            F.sum("silences").alias("dropouts"),
            count_if(col("silences") > 0).alias("dropout_visits"),
            (F.sum("silences") / F.sum("nodes")).alias("dropout_rate"),
            F.max("longest_wait").alias("longest_gap_seconds"),
        )
        .filter(col("dropouts") > 0)
    )
