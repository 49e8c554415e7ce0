"""Skew-tolerant window functions over each key's ordered rows.

    tracks = Timeline(nodes, ["visit_id"], ["inserted_at", "id"])
    tracks.scan(nodes, number=row_number(), activity=last_known("activity_type"))

Without hot keys, a scan is an ordinary window. With hot keys, the window runs per slice and is
combined with a carry value from the other slices: a first pass aggregates each hot slice to one
summary, a window over those summaries computes each slice's carry, and the carries are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lag,
    last,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from doorstep.functions import ColumnOrName, as_column
from doorstep.functions.aggregates import first_non_null, is_true, last_non_null
from doorstep.operators.slices import CountedSlices, KeySlices
from doorstep.scratch import materialize


class WindowFrames:
    """Window specs that share the same partitioning and ordering."""

    def __init__(self, keys: list[str], order: list[str]):
        self.ordered = Window.partitionBy(*keys).orderBy(*order)
        self.so_far = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.before = self.ordered.rowsBetween(Window.unboundedPreceding, -1)
        self.whole = self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to combine its results across slices."""

    local: Callable[[WindowFrames], Column]
    """The window function evaluated within one slice."""
    summary: Callable[[Column], Column]
    """The aggregate that summarizes a slice for the other slices, given each row's position."""
    carry: Callable[[Column, WindowFrames], Column]
    """The window function over a key's summaries that computes each slice's carry."""
    combine: Callable[[Column, Column, WindowFrames], Column]
    """The expression that combines the local result and the carry into the final value."""


class Timeline(KeySlices):
    """Ordered per-key operations. Results may include a slice id column, named by ``column``."""

    def scan(self, rows: DataFrame, /, **columns: Scan | Column) -> DataFrame:
        """Add the scans as columns, followed by any plain expressions, which may reference them.

        Successive scans of a DataFrame share one shuffle and one sort.
        """
        scans = {name: expr for name, expr in columns.items() if isinstance(expr, Scan)}
        derived = {name: expr for name, expr in columns.items() if name not in scans}
        frames = WindowFrames(self.groups, self.order)
        if self.is_split:
            rows = self._scan_slices(self.label(rows), scans, frames)
        else:
            results = {name: scan.local(frames) for name, scan in scans.items()}
            rows = self.spread(rows).withColumns(results)
        return rows.withColumns(derived) if derived else rows

    def distinct(
        self,
        rows: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Deduplicate on the key and order columns, treating matches as duplicate deliveries.

        ``enrich`` may add columns by joining on other keys. It is applied at a point where later
        scans neither recompute those joins nor need an extra shuffle because of them.
        """
        if self.is_split:
            # Duplicates land in the same slice, so drop them before that shuffle to avoid skew.
            return materialize(
                self.label(enrich(rows.dropDuplicates(self.keys + self.order)))
            )
        with_previous = self.scan(enrich(rows), _previous=previous(self.position))
        return with_previous.filter(~col("_previous").eqNullSafe(self.position)).drop(
            "_previous"
        )

    def _scan_slices(
        self, rows: DataFrame, scans: dict[str, Scan], frames: WindowFrames
    ) -> DataFrame:
        carry_scans = {f"_carry_{name}": scan for name, scan in scans.items()}
        results = {
            name: scan.combine(scan.local(frames), col(f"_carry_{name}"), frames)
            for name, scan in scans.items()
        }
        with_carries = self.attach(self.spread(rows), self._carries(rows, carry_scans))
        return with_carries.withColumns(results).drop(*carry_scans)

    def _carries(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        summaries = (
            rows.filter(self.is_hot)
            .groupBy(*self.groups)
            .agg(
                *[
                    scan.summary(self.position).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        summary_frames = WindowFrames(self.keys, [self.column])
        carries = {
            name: scan.carry(col(name), summary_frames) for name, scan in scans.items()
        }
        return materialize(summaries.withColumns(carries))


class CountedTimeline(CountedSlices, Timeline):
    """A timeline for callers that already have a row ``count`` per key."""


def running_sum(value: ColumnOrName) -> Scan:
    """Compute the cumulative sum including the current row, treating nulls as zero."""
    return Scan(
        local=lambda frames: F.sum(zeroifnull(value)).over(frames.so_far),
        summary=lambda position: F.sum(value),
        carry=lambda summary, frames: F.sum(summary).over(frames.before),
        combine=lambda local, carry, frames: local + zeroifnull(carry),
    )


def running_count(condition: ColumnOrName) -> Scan:
    """Compute the cumulative count of matching rows. Given a change flag, this yields run ids."""
    return running_sum(is_true(condition).cast("long"))


def row_number() -> Scan:
    """Compute the 1-based row number as a bigint, since a key may have more than 2^31 rows."""
    return running_sum(lit(1))


def previous(value: ColumnOrName) -> Scan:
    """Return the previous row's value (lag), or null for a key's first row."""
    return Scan(
        local=lambda frames: lag(value).over(frames.ordered),
        summary=lambda position: max_by(value, position),
        carry=lambda summary, frames: lag(summary).over(frames.ordered),
        combine=lambda local, carry, frames: when(
            lag(lit(True)).over(frames.ordered), local
        ).otherwise(carry),
    )


def following(value: ColumnOrName) -> Scan:
    """Return the next row's value (lead), or null for a key's last row."""
    return Scan(
        local=lambda frames: F.lead(value).over(frames.ordered),
        summary=lambda position: min_by(value, position),
        carry=lambda summary, frames: F.lead(summary).over(frames.ordered),
        combine=lambda local, carry, frames: when(
            F.lead(lit(True)).over(frames.ordered), local
        ).otherwise(carry),
    )


def last_known(value: ColumnOrName, *, inclusive: bool = True) -> Scan:
    """Forward fill with the last non-null value, including the current row if ``inclusive``."""
    last_value = last(value, ignorenulls=True)
    return Scan(
        local=lambda frames: last_value.over(
            frames.so_far if inclusive else frames.before
        ),
        summary=lambda position: last_non_null(value, position),
        carry=lambda summary, frames: last(summary, ignorenulls=True).over(
            frames.before
        ),
        combine=lambda local, carry, frames: coalesce(local, carry),
    )


def next_known(value: ColumnOrName, *, inclusive: bool = True) -> Scan:
    """Backward fill with the next non-null value, including the current row if ``inclusive``."""

    def lead_ignore_nulls(column: Column, frames: WindowFrames) -> Column:
        # lead(...) ignore nulls is linear; first() over the rest of a partition is quadratic.
        lead = call_function("lead", column, lit(1), lit(None), lit(True))
        return lead.over(frames.ordered)

    value = as_column(value)
    current = [value] if inclusive else []
    return Scan(
        local=lambda frames: coalesce(*current, lead_ignore_nulls(value, frames)),
        summary=lambda position: first_non_null(value, position),
        carry=lead_ignore_nulls,
        combine=lambda local, carry, frames: coalesce(local, carry),
    )


def key_max(value: ColumnOrName) -> Scan:
    """Compute the maximum over all rows of the key."""
    return _whole_key_scan(F.max, as_column(value))


def key_sum(value: ColumnOrName) -> Scan:
    """Compute the sum over all rows of the key."""
    return _whole_key_scan(F.sum, as_column(value))


def _whole_key_scan(aggregate: Callable[[Column], Column], value: Column) -> Scan:
    return Scan(
        local=lambda frames: aggregate(value).over(frames.whole),
        summary=lambda position: aggregate(value),
        carry=lambda summary, frames: aggregate(summary).over(frames.whole),
        combine=lambda local, carry, frames: coalesce(carry, local),
    )
