"""Point-in-time joins of events to the helper's vehicle and active bonus offers.

Intervals are inclusive at both ends, so an event on a boundary or overlap gets one row per match.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from doorstep.functions.times import timestamp
from doorstep.operators.intervals import interval_join
from doorstep.plans.history.changes import read_changes, read_deduplicated_changes
from doorstep.plans.rules import EXTRACT_TIME, get_bonus_offers
from doorstep.sources.tables import read_tables


def with_vehicle(
    events: DataFrame, snapshots: DataFrame, helper_col: str, run_time: datetime
) -> DataFrame:
    """Add ``vehicle_at_event`` for the given helper column. Open versions end at ``run_time``."""
    versions = snapshots.select(
        col("helper_id").alias(helper_col),
        col("vehicle").alias("vehicle_at_event"),
        "valid_from",
        coalesce("valid_to", timestamp(run_time)).alias("valid_to"),
    )
    # Events with a null helper never match. Salt the join key so they don't skew one partition.
    events, versions = (
        df.withColumn(
            "_spread", when(isnull(helper_col), F.hash(time_col)).otherwise(0)
        )
        for df, time_col in ((events, "inserted_at"), (versions, "valid_from"))
    )
    join_keys = [helper_col, "_spread"]
    matched = interval_join(
        events, versions, join_keys, "inserted_at", "valid_from", "valid_to"
    )
    return matched.drop("_spread").fillna("none", ["vehicle_at_event"])


def with_bonus(
    events: DataFrame,
    offers: DataFrame,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``bonus_id`` and ``priority_bonus_at_event``, converted from cents to currency units.

    Pass the raw events as ``sample_from`` to make hot key detection cheaper.
    """
    time_cols = ("inserted_at", "offered_from", "offered_until")
    matched = interval_join(
        events, offers, ["visit_id"], *time_cols, how=how, sample_from=sample_from
    )
    return matched.withColumn("priority_bonus_at_event", col("amount_in_cents") / 100)


def vehicle_at_event(
    spark: SparkSession, data_dir: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the associated helper's vehicle at the time of each visit event."""
    events, snapshots = read_tables(spark, data_dir, "visit_events", "helper_snapshots")
    events = read_changes(events, "helper_id").distinct()
    return with_vehicle(events, snapshots, "helper_id", run_time).select(
        "event_id", "visit_id", "helper_id", "valid_from", "vehicle_at_event"
    )


def bonus_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priority bonus offers active at the time of each visit event."""
    events, visit_records = read_tables(
        spark, data_dir, "visit_events", "visit_records"
    )
    _, deduplicated = read_deduplicated_changes(events)
    return with_bonus(
        deduplicated, get_bonus_offers(visit_records), sample_from=events
    ).select("event_id", "bonus_id", "visit_id", "priority_bonus_at_event")
