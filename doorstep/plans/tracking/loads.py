"""Scheduled loads of the tracking tables. Runs are idempotent and safe to retry if interrupted.

If ``publish_as`` is set, a load finishes by pointing that catalog name at the new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_sub, desc, lit

from doorstep.functions.times import as_utc, day_of
from doorstep.operators.columns import lower_case_except
from doorstep.operators.slices import KeySlices
from doorstep.plans.rules import EXTRACT_TIME, LAST_FULL_DAY, filter_completed_in_person
from doorstep.plans.tracking.activity import (
    ACTIVITY_KEY,
    ACTIVITY_SOURCES,
    build_activity_report,
)
from doorstep.plans.tracking.report import REPORT_SOURCES, tracking_report
from doorstep.scratch import (
    materialize,
    release,
    materialize_if_needed,
    new_scratch_path,
)
from doorstep.sinks.loads import (
    LOAD_TIME_COLUMN,
    DayRange,
    format_for_warehouse,
    upsert_latest,
)
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import read_tables

_SHORT_RANGE_DAYS = 7
_LAST_RUN_TIME = EXTRACT_TIME - timedelta(hours=1)


def _filter_scheduled_visits(
    visits: DataFrame, days: DayRange, run_time: datetime | date
) -> DataFrame:
    return visits.filter(days.covers("scheduled_for", as_utc(run_time).date()))


def _join_visit_nodes(visits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join nodes to some visits, a stuck tracker's slice by slice."""
    slices = KeySlices(nodes, ["visit_id"], ["id"])
    return slices.join(nodes, visits).drop(slices.column)


def _read_report_sources(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    days: DayRange,
    run_time: datetime,
) -> list[DataFrame]:
    """Read a report's source tables, filtering visits to those scheduled on the given days."""
    visits, nodes, *other_tables = read_tables(spark, data_dir, *table_names)
    visits = _filter_scheduled_visits(visits, days, run_time)
    if days.end - days.start <= _SHORT_RANGE_DAYS:
        # A short range matches few nodes, so filter them up front to avoid rescanning the table.
        nodes = materialize_if_needed(
            _join_visit_nodes(visits.selectExpr("id as visit_id"), nodes)
        )
    return [visits, nodes, *other_tables]


def _upsert_report(
    table: StoredTable, report: DataFrame, keys: Sequence[str], run_time: datetime
) -> None:
    """Upsert a report that has one row per key.

    The report is materialized only if the table exists, because the upsert reads it twice.
    """
    if table.exists():
        batch = materialize(format_for_warehouse(report, run_time))
        upsert_latest(table, batch, [key.upper() for key in keys], LOAD_TIME_COLUMN)
        release(batch)
    else:
        table.replace(format_for_warehouse(report, run_time))


def _publish_and_read(table: StoredTable, name: str | None) -> DataFrame:
    if name:
        table.publish(name)
    return table.read()


def load_tracking_report(
    spark: SparkSession,
    data_dir: str,
    target: str,
    run_time: datetime,
    days: DayRange = DayRange(0, 1),
    publish_as: str | None = None,
) -> DataFrame:
    """Upsert the tracking report for the given days into a table with one current row per visit."""
    report = tracking_report(
        *_read_report_sources(spark, data_dir, REPORT_SOURCES, days, run_time)
    )
    table = StoredTable(spark, target, order=[desc("SCHEDULED_FOR"), "VISIT_ID"])
    _upsert_report(table, report, ["visit_id"], run_time)
    return _publish_and_read(table, publish_as)


def load_activity_report(
    spark: SparkSession,
    data_dir: str,
    target: str,
    run_time: datetime,
    days: DayRange = DayRange(0, 2),
    publish_as: str | None = None,
) -> DataFrame:
    """Upsert the activity report for the given days. Licence numbers are never written."""
    report = build_activity_report(
        *_read_report_sources(spark, data_dir, ACTIVITY_SOURCES, days, run_time)
    )
    table = StoredTable(spark, target, order=[desc("FIRST_NODE_INSERTED_AT")])
    _upsert_report(table, report, ACTIVITY_KEY, run_time)
    return _publish_and_read(table, publish_as)


def load_visit_nodes(
    spark: SparkSession,
    data_dir: str,
    target: str,
    run_date: date,
    days: DayRange | int | date,
    publish_as: str | None = None,
) -> DataFrame:
    """Overwrite the given ``scheduled_date`` partitions with nodes of completed in-person visits.

    ``days`` is a range of day offsets, a number of days or a backfill start date.
    """
    if isinstance(days, date):
        days = DayRange.since(days, run_date)
    elif isinstance(days, int):
        days = DayRange.last(days)
    visits, nodes = read_tables(spark, data_dir, "visits", "visit_path_nodes")
    visit_dates = filter_completed_in_person(
        _filter_scheduled_visits(visits, days, run_date)
    ).select("visit_id", day_of("scheduled_for").alias("scheduled_date"))
    table = StoredTable(spark, target, partition_by="scheduled_date")
    start_date, end_date = days.dates(run_date)
    table.replace_days(
        lambda day: start_date <= day <= end_date, _join_visit_nodes(visit_dates, nodes)
    )
    return _publish_and_read(table, publish_as)


def location_metrics_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = _LAST_RUN_TIME,
    history_days: int = 10_000,
    unsettled_days: int = 30,
    overlap_days: int = 15,
) -> DataFrame:
    """Populate the tracking table in two loads and return its key metrics.

    The historical load runs as of ``unsettled_days`` ago. The incremental load covers the days
    since then and reprocesses the last ``overlap_days`` of the historical load.
    """
    target = target or new_scratch_path(spark, "location_metrics")
    history_cutoff = run_time - timedelta(unsettled_days)
    load_tracking_report(
        spark, data_dir, target, history_cutoff, DayRange.last(history_days)
    )
    incremental_range = DayRange.last(unsettled_days + overlap_days)
    report = load_tracking_report(spark, data_dir, target, run_time, incremental_range)
    return lower_case_except(report).select(
        "visit_id",
        "helper_id",
        "scheduled_for",
        "updated_at",
        "nodes_count",
        "max_seconds_between_nodes",
        "total_nodes_distance_meters",
        "transpo_response",
    )


def node_activity_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = _LAST_RUN_TIME,
) -> DataFrame:
    """Run a full load of the activity table through the run date and return its contents."""
    target = target or new_scratch_path(spark, "node_activity")
    full_range = DayRange.since(date.min, as_utc(run_time).date())
    report = load_activity_report(spark, data_dir, target, run_time, full_range)
    return lower_case_except(report, [LOAD_TIME_COLUMN])


def visit_day_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fill_date: date = date(2022, 1, 1),
    run_date: date = LAST_FULL_DAY,
    recent_days: int = 7,
) -> DataFrame:
    """Backfill the node table from ``fill_date`` and return a daily summary of its contents.

    Recent days are reloaded at the end to pick up nodes that arrived during a long backfill.
    """
    target = target or new_scratch_path(spark, "visit_nodes")
    load_visit_nodes(spark, data_dir, target, run_date, fill_date)
    daily_stats = (
        load_visit_nodes(spark, data_dir, target, run_date, recent_days)
        .groupBy("scheduled_date")
        .agg(
            count_distinct("visit_id").alias("visit_count"),
            count("*").alias("node_count"),
            F.max("inserted_at").alias("last_node_at"),
        )
    )
    offset = col("id").cast("int")
    calendar = spark.range(
        DayRange.since(fill_date, run_date).end, numPartitions=1
    ).select(
        date_sub(lit(run_date), offset).alias("scheduled_date"),
        offset.alias("day_offset"),
    )
    return calendar.join(daily_stats, "scheduled_date", "left").fillna(
        0, ["visit_count", "node_count"]
    )
