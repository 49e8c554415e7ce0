"""Time interval operators: range joins, overlap metrics and expansion to daily rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from doorstep.functions import ColumnOrName, as_column
from doorstep.functions.times import exact_seconds_between, seconds_between
from doorstep.operators.slices import KeySlices
from doorstep.operators.timeline import Timeline, previous, running_count, running_sum
from doorstep.scratch import materialize

# Keys with more periods than this get a time bin added to the join key.
_HOT_KEY_PERIOD_THRESHOLD = 64
_MIN_BIN_SECONDS = 1e-3


def interval_join(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    *,
    how: Literal["left", "inner"] = "left",
    end_inclusive: bool = True,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join each point to every period that has the same key and contains its timestamp.

    Periods may overlap. A period with a null bound, or that ends before it starts, matches nothing.
    Apart from the join keys, the two DataFrames must have distinct column names.

    A plain join compares each point with all periods for its key, which is the cheapest plan for
    unskewed keys. Keys with many points are split into time slices, and periods are replicated to
    the slices they overlap. Slice boundaries are sampled from ``points``, or from ``sample_from``,
    a cheaper DataFrame with similar keys and times. Keys with many periods are also binned by time,
    so a point is only compared with nearby periods. Neither optimization changes the result.
    """
    keys = list(keys)
    periods = periods.dropna(subset=keys).filter(col(start) <= col(end))
    output_cols = [
        *points.columns,
        *[name for name in periods.columns if name not in keys],
    ]

    slices = KeySlices(points if sample_from is None else sample_from, keys, [time])
    if slices.is_split:
        points, periods = slices.label(points), _replicate_by_slice(
            periods, slices, start, end
        )
        keys.append(slices.column)

    grids = _build_bin_grids(periods, keys, start, end)
    if grids is not None:
        bins = explode(sequence(_bin_index(start), _bin_index(end)))
        points = (
            points.join(grids, keys, "left")
            .withColumn("_bin", _bin_index(time))
            .drop("_grid")
        )
        periods = (
            periods.join(grids, keys, "left").withColumn("_bin", bins).drop("_grid")
        )
        keys.append("_bin")

    aliases = {name: f"_period_{name}" for name in keys}
    conditions = [
        *[col(name) == col(alias) for name, alias in aliases.items()],
        col(start) <= col(time),
        col(time) <= col(end) if end_inclusive else col(time) < col(end),
    ]
    return points.join(periods.withColumnsRenamed(aliases), conditions, how).select(
        *output_cols
    )


def _replicate_by_slice(
    periods: DataFrame, slices: KeySlices, start: str, end: str
) -> DataFrame:
    """Replicate each period to every slice it overlaps, labelling each copy with its slice.

    A period matches all points in its interior slices, so there are few copies relative to matches.
    """
    (time,) = slices.order
    bounds = {"_first_slice": start, "_last_slice": end}
    for name, bound_col in bounds.items():
        labelled = slices.label(periods.withColumn(time, col(bound_col)))
        periods = labelled.withColumnRenamed(slices.column, name)
    return periods.withColumn(slices.column, explode(sequence(*bounds))).drop(
        time, *bounds
    )


def _build_bin_grids(
    periods: DataFrame, keys: list[str], start: str, end: str
) -> DataFrame | None:
    """Build time bins from each hot key's first start to its last, sized to its mean period length.

    A period of length l overlaps at most l / width + 2 bins, so binning at most triples the rows.
    """
    hot_keys = (
        periods.groupBy(*keys)
        .agg(
            count("*").alias("_n"),
            F.min(start).alias("_first"),
            F.max(start).alias("_last"),
        )
        .filter(col("_n") > _HOT_KEY_PERIOD_THRESHOLD)
    )
    if hot_keys.isEmpty():
        return None
    mean_length = avg(seconds_between(start, least(end, "_last")))
    width = greatest(mean_length, lit(_MIN_BIN_SECONDS))
    return materialize(
        periods.join(materialize(hot_keys), keys)
        .groupBy(*keys, "_first", "_last")
        .agg(width.alias("_width"))
        .select(*keys, struct("_first", "_last", "_width").alias("_grid"))
    )


def _bin_index(time: str) -> Column:
    clamped = greatest("_grid._first", least(time, "_grid._last"))
    return zeroifnull(
        floor(seconds_between("_grid._first", clamped) / col("_grid._width"))
    )


def period_overlaps(
    periods: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str
) -> DataFrame:
    """For each half-open period, count the other periods with the same key that overlap it.

    Returns the keys, the id, ``overlaps`` and ``overlap_seconds``, the time shared with at least
    one other period. Uses a sweep line over sorted start and end events to avoid a self-join.
    """
    events = periods.filter(col(start) < col(end)).select(
        *keys,
        id_col,
        stack(lit(2), col(start), lit(True), col(end), lit(False)).alias("at", "opens"),
    )
    is_start = col("opens")
    timeline = Timeline(events, keys, ["at", "opens", id_col])
    events = timeline.scan(
        events,
        opened=running_count(is_start),
        closed=running_count(~is_start),
        since=previous("at"),
    )
    active_before = col("opened") - col("closed") + when(is_start, -1).otherwise(1)
    segment_overlap = when(active_before > 1, exact_seconds_between("since", "at"))
    events = timeline.scan(events, shared_so_far=running_sum(segment_overlap))

    def value_at_start(name: str) -> Column:
        return F.max(when(is_start, col(name)))

    def value_at_end(name: str) -> Column:
        return F.max(when(~is_start, col(name)))

    overlap_seconds = value_at_end("shared_so_far") - value_at_start("shared_so_far")
    return events.groupBy(*keys, id_col).agg(
        (value_at_end("opened") - value_at_start("closed") - 1).alias("overlaps"),
        overlap_seconds.cast("double").alias("overlap_seconds"),
    )


def expand_days(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, date_col: str
) -> DataFrame:
    """Explode rows to one per date from ``start`` to ``end`` inclusive, dropping empty ranges."""
    start, end = as_column(start), as_column(end)
    return df.withColumn(date_col, explode(when(start <= end, sequence(start, end))))


def daily_totals(
    changes: DataFrame,
    keys: Sequence[str],
    first_day: date,
    last_day: date,
    *,
    stocks: dict[str, Column],
    flows: dict[str, Column],
) -> DataFrame:
    """Aggregate changes by their ``date`` column into one row per key and day.

    ``stocks`` are cumulative sums and ``flows`` are daily sums. A key has no rows before its first
    change. Changes are pre-aggregated by key and day, so the remaining work scales with the number
    of days rather than the number of entities.
    """
    date_window = Window.partitionBy(*keys).orderBy("_changed")
    next_change = lead("_changed").over(date_window)
    totals = (
        changes.filter(col("date") <= last_day)
        .groupBy(*keys, col("date").alias("_changed"))
        .agg(*[F.sum(amount).alias(name) for name, amount in (stocks | flows).items()])
        .withColumns(
            {"_through": least(date_sub(next_change, 1), lit(last_day))}
            | {name: F.sum(name).over(date_window) for name in stocks}
        )
    )
    daily = expand_days(
        totals, greatest("_changed", lit(first_day)), "_through", "date"
    )
    is_change_date = col("date") == col("_changed")
    daily_flows = [
        when(is_change_date, col(name)).otherwise(0).alias(name) for name in flows
    ]
    return daily.select(*keys, "date", *stocks, *daily_flows)
