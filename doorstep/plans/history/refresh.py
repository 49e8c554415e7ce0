"""Incremental refresh of the stored status timeline, including late-arriving events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorstep.functions.times import as_utc, timestamp
from doorstep.operators.slices import KeySlices
from doorstep.operators.timeline import following, row_number
from doorstep.plans.history.changes import read_deduplicated_changes
from doorstep.plans.history.states import at_and_after_column_names, forward_fill_scans
from doorstep.plans.rules import EXTRACT_TIME
from doorstep.scratch import materialize_if_needed, new_scratch_path
from doorstep.sinks.loads import upsert_latest
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import read_table


def status_timeline(events: DataFrame) -> DataFrame:
    """Return deduplicated events with sequence number, before/after status and next event time."""
    timeline, changes = read_deduplicated_changes(events, "state_after")
    return timeline.scan(
        changes,
        event_number=row_number(),
        **forward_fill_scans("status", "state_after"),
        event_valid_until=following("inserted_at"),
    ).select(
        "event_id",
        "visit_id",
        "event_number",
        *at_and_after_column_names("status"),
        "event_valid_until",
    )


def refresh_timeline(
    spark: SparkSession, data_dir: str, target: str, until: datetime | None = None
) -> DataFrame:
    """Refresh the stored timeline with events written before ``until`` (default: all events).

    Only visits with newly written events are rebuilt, each from its full event history. The rows
    and the watermark are committed atomically, so reruns and resumed runs are idempotent.
    """
    table = StoredTable(spark, target)
    events = read_table(spark, data_dir, "visit_events")
    watermark = datetime.fromisoformat(
        table.progress().get("read_until", datetime.min.isoformat())
    )
    is_new = col("updated_at") >= timestamp(watermark)
    if until is None:
        max_updated_at = events.filter(is_new).agg(F.max("updated_at")).first()[0]
        until = (
            max_updated_at + timedelta(microseconds=1) if max_updated_at else watermark
        )

    if not table.exists() or as_utc(until) > watermark:
        events = events.filter(col("updated_at") < timestamp(until))
        if table.exists():
            changed_ids = materialize_if_needed(
                events.filter(is_new).select("visit_id").distinct()
            )
            slices = KeySlices(events, ["visit_id"], ["inserted_at", "id"])
            events = materialize_if_needed(
                slices.join(events, changed_ids, "left_semi").drop(slices.column)
            )
        updates = status_timeline(events).withColumn("read_until", timestamp(until))
        progress = {"read_until": as_utc(until).isoformat()}
        upsert_latest(table, updates, ["visit_id", "event_id"], "read_until", progress)
    return table.read().drop("read_until")


def visit_timeline_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = EXTRACT_TIME,
    instalments: int = 3,
    days_apart: int = 15,
) -> DataFrame:
    """Backfill the stored timeline in ``instalments`` batches, so a failure loses at most one.

    Batch cutoffs are spaced ``days_apart`` days apart, counting back from ``run_time``. The final
    batch processes all remaining events.
    """
    target = target or new_scratch_path(spark, "visit_timeline")
    for batches_left in range(instalments - 1, 0, -1):
        refresh_timeline(
            spark, data_dir, target, run_time - timedelta(batches_left * days_apart)
        )
    return refresh_timeline(spark, data_dir, target)
