"""Audit of late-arriving data that fell outside the scheduled loads' lookback windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from doorstep.functions.aggregates import is_true
from doorstep.functions.times import day_of, timestamp
from doorstep.plans.rules import EXTRACT_TIME, filter_completed_in_person
from doorstep.sources.tables import read_tables


@dataclass(frozen=True)
class LoadSchedule:
    """A load's lookback window (``window_days``) and the time of its last run each day."""

    name: str
    window_days: int
    last_run: time

    def __post_init__(self):
        if self.window_days < 1:
            raise ValueError(f"{self.name} must cover at least one day")

    @property
    def since_midnight(self) -> timedelta:
        return datetime.combine(datetime.min, self.last_run) - datetime.min


SCHEDULES = (
    LoadSchedule("location_metrics", 1, time(23)),
    LoadSchedule("node_activity", 2, time(4, 21)),
)


def load_window_audit(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = EXTRACT_TIME,
    loads: Sequence[LoadSchedule] = SCHEDULES,
) -> DataFrame:
    """Report late-arriving data and the required lookback per load and visit date, for backfills.

    A visit is missed if it was completed after the last run covering its date. Otherwise, it is
    stale if any of its nodes was stored after that run. Dates whose last run is still pending are
    excluded.
    """
    visits, nodes = read_tables(spark, data_dir, "visits", "visit_path_nodes")
    load_name, window_days, run_offset = (
        array(*[lit(getattr(load, field)) for load in loads])[col("load")]
        for field in ("name", "window_days", "since_midnight")
    )
    load_index = explode(lit(list(range(len(loads)))))

    def first_load_date(timestamp_col: str) -> Column:
        """Return the first date whose last run is at or after the timestamp."""
        return date_add(
            day_of(col(timestamp_col) - run_offset - timedelta(microseconds=1)), 1
        )

    # Pre-aggregate nodes by arrival date so a stuck tracker does not skew the join.
    arrival_counts = (
        nodes.withColumn("load", load_index)
        .groupBy("visit_id", "load", first_load_date("updated_at").alias("seen_on"))
        .count()
    )
    visit_date = col("scheduled_date")
    last_run_date = date_add(visit_date, window_days - 1)
    last_run_at = (last_run_date.cast("timestamp_ntz") + run_offset).alias(
        "last_run_at"
    )
    visit_stats = (
        filter_completed_in_person(visits)
        .withColumns({"scheduled_date": day_of("scheduled_for"), "load": load_index})
        .filter(last_run_at < timestamp(run_time))
        .join(arrival_counts, ["visit_id", "load"], "left")
        .groupBy(
            "visit_id",
            "load",
            visit_date,
            first_load_date("completed_at").alias("completed_on"),
        )
        .agg(
            F.sum(
                when(col("seen_on") > last_run_date, col("count")).otherwise(0)
            ).alias("late"),
            F.max("seen_on").alias("seen_on"),
        )
    )
    is_missed = is_true(col("completed_on") > last_run_date)
    days_needed = (
        datediff(greatest(visit_date, "completed_on", "seen_on"), visit_date) + 1
    )
    return visit_stats.groupBy(
        load_name.alias("load_name"), visit_date, last_run_at
    ).agg(
        count("*").alias("visit_count"),
        count_if(is_missed).alias("missed_visits"),
        count_if(~is_missed & (col("late") > 0)).alias("stale_visits"),
        F.sum("late").alias("late_nodes"),
        F.max(days_needed).alias("window_days_needed"),
    )
