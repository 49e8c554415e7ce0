"""Streaming jobs over GPS nodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    try_divide,
)

from doorstep.functions.aggregates import is_true
from doorstep.functions.times import day_of, epoch_seconds, seconds_between, to_utc_ntz
from doorstep.operators.timeline import CountedTimeline, Timeline, previous
from doorstep.plans.tracking.phase_summary import total_meters
from doorstep.plans.tracking.tracks import step_meters
from doorstep.scratch import materialize_if_needed
from doorstep.sinks.loads import upsert_latest
from doorstep.sinks.stored_table import Progress, StoredTable
from doorstep.streaming.runner import (
    FILES_PER_BATCH,
    is_batch_applied,
    read_affected_partitions,
    read_landing_stream,
    run_batches,
)

SESSION_GAP = timedelta(minutes=30)
ALLOWED_LATENESS = timedelta(hours=2)
WINDOW_SECONDS = 300

# Rows that start within one session gap of each other share a session, so pre-aggregate them into
# gap-sized buckets. This caps each account's window partition at 48 rows per day.
_MERGE_SESSIONS_SQL = f"""
    WITH pooled AS (
        SELECT account_id, min(session_start) AS first_at, max(session_end) AS last_at,
            sum(node_count) AS nodes, sum(marker_nodes) AS markers
        FROM {{rows}}
        GROUP BY account_id,
            (session_start - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {SESSION_GAP.seconds} SECONDS
    ), marked AS (
        SELECT *, first_at > INTERVAL {SESSION_GAP.seconds} SECONDS + max(last_at) OVER (
            PARTITION BY account_id ORDER BY first_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_break
        FROM pooled
    ), numbered AS (
        SELECT *, count_if(is_break) OVER (PARTITION BY account_id ORDER BY first_at) AS session
        FROM marked
    )
    SELECT account_id, min(first_at) AS session_start, max(last_at) AS session_end,
        sum(nodes) AS node_count, sum(markers) AS marker_nodes
    FROM numbered GROUP BY account_id, session"""

_AGGREGATE_WINDOWS_SQL = """
    SELECT visit_id, window_start, sum(node_count) AS node_count, sum(moving_nodes) AS moving_nodes,
        sum(accuracy_sum) AS accuracy_sum, sum(accuracy_count) AS accuracy_count
    FROM {rows} GROUP BY visit_id, window_start"""


def _nodes_to_segments(nodes: DataFrame) -> DataFrame:
    point = struct("inserted_at", "id", "lon", "lat")
    null_double = lit(None).cast("double")
    return nodes.select(
        "visit_id",
        "day",
        point.alias("first"),
        point.alias("last"),
        lit(1).alias("nodes_count"),
        null_double.alias("max_seconds_between_nodes"),
        null_double.alias("total_nodes_distance_meters"),
        is_true(col("type") == "complete").alias("is_complete"),
    )


def _merge_segments(
    segments: DataFrame, keys: list[str], counts: DataFrame | None = None
) -> DataFrame:
    """Merge each key's track segments, including the time and distance between adjacent segments.

    ``counts`` optionally provides each key's segment ``count`` and an ``is_wanted`` filter flag.
    """
    segments = segments.selectExpr(
        "*", "first.inserted_at as first_at", "first.id as first_id"
    )
    order_by = ["first_at", "first_id"]
    if counts is None:
        timeline = Timeline(segments, keys, order_by)
    else:
        timeline = CountedTimeline(segments, keys, order_by, counts)
        selected_keys = materialize_if_needed(counts.filter("is_wanted").select(*keys))
        segments = timeline.join(segments, selected_keys, "left_semi")
    seconds = seconds_between("before.inserted_at", "first.inserted_at")
    meters = step_meters("before.lon", "before.lat", "first.lon", "first.lat")
    gap_col = "max_seconds_between_nodes"
    dist_col = "total_nodes_distance_meters"
    return (
        timeline.scan(segments, before=previous("last"))
        .withColumn("meters", meters)
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("nodes_count").alias("nodes_count"),
            F.max(greatest(gap_col, seconds)).alias(gap_col),
            total_meters(
                coalesce(col(dist_col) + col("meters"), dist_col, "meters")
            ).alias(dist_col),
            F.max("is_complete").alias("is_complete"),
        )
    )


def keep_track_metrics(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each visit's track metrics, accounting for late-arriving nodes.

    A late node can fall between two existing nodes, so raw nodes are stored too. The table has one
    row per visit per day, and a batch recomputes only the affected rows, so a tracker that never
    stops is not reread in full. A single count of the stored nodes on the batch's days determines
    both the rows to recompute and the number of tasks.
    """
    metrics_table = StoredTable(spark, target)
    nodes_table = StoredTable(spark, f"{target}/nodes", partition_by="day")
    node_stream = read_landing_stream(
        spark, landing, "visit_path_nodes", files_per_batch
    ).select(
        "visit_id",
        day_of("inserted_at").alias("day"),
        "inserted_at",
        "id",
        "lon",
        "lat",
        "type",
    )
    keys = ["visit_id", "day"]

    def append_nodes(batch: DataFrame, progress: Progress) -> DataFrame:
        if not is_batch_applied(nodes_table, progress):
            nodes_table.append(batch, progress)
        return nodes_table.read_changed_days("is_new")

    def count_nodes(stored_nodes: DataFrame) -> DataFrame:
        has_new_nodes = F.max("is_new").alias("is_wanted")
        return stored_nodes.groupBy(*keys).agg(count("*").alias("count"), has_new_nodes)

    def upsert_metrics(counts: DataFrame, progress: Progress) -> None:
        segments = _nodes_to_segments(
            read_affected_partitions(counts, nodes_table, "day")
        )
        metrics = _merge_segments(segments, keys, counts)
        versioned_metrics = metrics.withColumn(
            "batch", lit(progress["batch"]).cast("long")
        )
        upsert_latest(metrics_table, versioned_metrics, keys, "batch", progress)

    run_batches(
        node_stream,
        metrics_table,
        upsert_metrics,
        store=append_nodes,
        reduce=count_nodes,
    )
    return read_track_metrics(spark, target)


def read_track_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Read the daily metrics written by ``keep_track_metrics`` and roll them up per visit."""
    return _merge_segments(StoredTable(spark, target).read(), ["visit_id"]).select(
        "visit_id",
        "nodes_count",
        col("first.inserted_at").alias("first_node_at"),
        col("last.inserted_at").alias("last_node_at"),
        "max_seconds_between_nodes",
        "total_nodes_distance_meters",
        "is_complete",
    )


def keep_tracking_sessions(
    spark: SparkSession,
    landing: str,
    target: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally sessionize each account's nodes into periods of continuous tracking.

    A gap of more than 30 minutes ends a session. A late node may merge two sessions into one.
    """
    table = StoredTable(spark, target)
    partial_sessions = (
        read_landing_stream(spark, landing, "visit_path_nodes", files_per_batch)
        .filter(isnotnull("account_id"))
        .select(
            "account_id",
            col("inserted_at").alias("session_start"),
            col("inserted_at").alias("session_end"),
            lit(1).cast("long").alias("node_count"),
            isnotnull("type").cast("long").alias("marker_nodes"),
        )
    )

    def merge_sessions(batch: DataFrame, progress: Progress) -> None:
        table.merge(batch, ["account_id"], _MERGE_SESSIONS_SQL, progress)

    run_batches(partial_sessions, table, merge_sessions)
    return table.read()


def keep_track_windows(
    spark: SparkSession,
    landing: str,
    target: str,
    off_time_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate each visit's nodes into five-minute tumbling windows.

    Nodes uploaded outside the allowed lateness are quarantined in ``off_time_folder``. Each batch
    adds its own counts to the table, so files may arrive in any order, however late.
    """
    table = StoredTable(spark, target)
    nodes = read_landing_stream(spark, landing, "visit_path_nodes", files_per_batch)
    event_time = col("inserted_at")
    seconds = epoch_seconds("inserted_at")
    is_on_time = is_true(
        col("updated_at").between(event_time, event_time + ALLOWED_LATENESS)
    )
    window_start = to_utc_ntz(
        timestamp_seconds(seconds - pmod(seconds, WINDOW_SECONDS))
    )
    counts = nodes.filter(is_on_time).select(
        "visit_id",
        window_start.alias("window_start"),
        lit(1).cast("long").alias("node_count"),
        is_true("is_moving").cast("long").alias("moving_nodes"),
        col("accuracy").alias("accuracy_sum"),
        isnotnull("accuracy").cast("long").alias("accuracy_count"),
    )

    def merge_counts(batch: DataFrame, progress: Progress) -> None:
        table.merge(
            batch, ["visit_id", "window_start"], _AGGREGATE_WINDOWS_SQL, progress
        )

    quarantine_query = (
        nodes.filter(~is_on_time)
        .writeStream.trigger(availableNow=True)
        .start(
            off_time_folder,
            "parquet",
            checkpointLocation=f"{table.path}/off_time_checkpoint",
        )
    )
    try:
        run_batches(counts, table, merge_counts)
    finally:
        quarantine_query.awaitTermination()
    mean_accuracy = try_divide("accuracy_sum", "accuracy_count").alias("mean_accuracy")
    return table.read().select(
        "visit_id", "window_start", "node_count", "moving_nodes", mean_accuracy
    )
