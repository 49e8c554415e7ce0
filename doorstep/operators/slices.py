"""Order-preserving skew handling that distributes the rows of hot keys across tasks.

A window or join on ``visit_id`` sends all rows of a visit to one task, and one stuck tracker can
account for a third of a table. ``KeySlices`` samples the table, finds the keys that are too large
for one task and splits each into consecutive sort-order ranges (slices). Data is then partitioned
by key and slice, with a partition count that scales with table size. Sampling only affects slice
boundaries and the partition count: results are the same for any boundaries.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from doorstep.operators.joins import semi_join
from doorstep.scratch import (
    is_small,
    materialize,
    get_rows_per_slice,
    get_rows_per_task,
)
from doorstep.session import get_shuffle_partitions

_SAMPLES_PER_SLICE = 32
_SAMPLE_SEED = 1
# Assigning a row to a slice takes up to four lookups, each over at most this many ranges.
_FANOUT = 16
_STRIDES = (_FANOUT**3, _FANOUT**2, _FANOUT, 1)
# Caps the size of per-slice broadcast tables. Past this limit, slices get larger instead.
MAX_SLICES = _FANOUT**4
_UNSPLIT = -1

_id_counter = itertools.count()


class KeySlices:
    """A plan for splitting the hot keys of ``source``, usable on any DataFrame derived from it.

    ``order`` lists the sort columns within a key, ascending with nulls first. Planning reads only
    the key and order columns of ``source``, once, and is skipped for small inputs unless
    ``rows_per_slice`` is given. Without hot keys, every method falls back to the plain Spark
    operation, with enough tasks that each sorts about ``spark.doorstep.taskRows`` rows or fewer.
    """

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.column = f"_slice_{next(_id_counter)}"
        self._bounds: DataFrame | None = None
        self._last_slice = 0
        self._tasks: int | None = None
        if rows_per_slice or not is_small(source):
            self._plan(
                source, rows_per_slice or get_rows_per_slice(source.sparkSession)
            )

    @property
    def is_split(self) -> bool:
        return self._bounds is not None

    @property
    def most_cuts(self) -> int:
        """Upper bound on the number of splits per key. A key's slice ids are consecutive."""
        return self._last_slice

    @property
    def groups(self) -> list[str]:
        """The partition columns: the keys, plus the slice id if any key is split."""
        return [*self.keys, self.column] if self.is_split else self.keys

    @property
    def position(self) -> Column:
        return struct(*self.order)

    @property
    def is_hot(self) -> Column:
        """Whether a labelled row belongs to a key that was split."""
        return col(self.column) != _UNSPLIT if self.is_split else lit(False)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id without a shuffle. Ids increase in sort order within a key."""
        if not self.is_split or self.column in rows.columns:
            return rows
        for stride in _STRIDES:
            if stride <= self._last_slice:
                rows = self._narrow(rows, stride)
        return rows

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add slice ids and repartition by key and slice, even if already partitioned by key."""
        if self._tasks:
            return self.label(rows).repartition(self._tasks, *self.groups)
        return self.label(rows).repartition(*self.groups) if self.is_split else rows

    def join(
        self, rows: DataFrame, per_key: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Equi-join on the keys, replicating the right side for each slice of a hot key."""
        if self.is_split:
            replicated = self._look_up(per_key, self._bounds.select(*self.groups))
            per_key = replicated.withColumn(
                self.column, coalesce(self.column, lit(_UNSPLIT))
            )
        if self._tasks:
            # Spark shuffles the left side to match, unless it can broadcast the right side.
            per_key = self.spread(per_key)
        return self.label(rows).join(per_key, self.groups, how)

    def attach(self, rows: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Left join labelled rows to a DataFrame with at most one row per hot slice."""
        return self._look_up(rows, per_slice)

    def in_slices(self, rows: DataFrame) -> DataFrame:
        """Filter labelled rows to those whose slice id matches a slice of their key."""
        return semi_join(rows, broadcast(self._bounds.select(*self.groups)))

    def _plan(self, source: DataFrame, rows_per_slice: int) -> None:
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        positions = source.select(*self.keys, self.position.alias("_from"))
        sample = materialize(
            positions.sample(samples_per_slice / rows_per_slice, _SAMPLE_SEED)
        )
        counts = sample.groupBy(*self.keys).count()
        hot_count = when(col("count") > samples_per_slice, col("count"))
        total, hot_total, max_count = counts.agg(
            F.sum("count"), F.sum(hot_count), F.max(hot_count)
        ).first()
        self._tasks = _choose_sort_partitions(
            source.sparkSession, (total or 0) * rows_per_slice / samples_per_slice
        )
        if not max_count:
            return

        subsample_fraction = min(1.0, samples_per_slice * MAX_SLICES / (2 * hot_total))
        self._last_slice = max(
            1, int(max_count * subsample_fraction) // samples_per_slice
        )
        key_window = Window.partitionBy(*self.keys).orderBy("_from")
        upper_bounds = {
            f"_until_{stride}": lead("_from", stride).over(key_window)
            for stride in _STRIDES
        }
        bounds = (
            sample.sample(subsample_fraction, _SAMPLE_SEED + 1)
            .withColumn("_index", row_number().over(key_window) - 1)
            .withColumn("_number", (col("_index") / samples_per_slice).cast("int"))
            .filter(
                (col("_index") % samples_per_slice == 0)
                & (col("_number") <= self._last_slice)
            )
            .withColumns(upper_bounds)
            .filter((col("_number") > 0) | col("_until_1").isNotNull())
            .sortWithinPartitions(*self.keys, "_number")
            .withColumn(self.column, monotonically_increasing_id())
        )
        self._bounds = materialize(bounds.drop("_index"))

    def _narrow(self, rows: DataFrame, stride: int) -> DataFrame:
        """Label each row with the first slice id in its range of ``stride`` slices.

        For rows already assigned to a wider range, only that range is searched.
        """
        slice_number = col("_number")
        first_slice = col(self.column)
        lower_bound = {f"_from_{name}": col("_from")[name] for name in self.order}
        upper_bound = {
            f"_until_{name}": col(f"_until_{stride}")[name] for name in self.order
        }
        metadata = {
            "_number": slice_number,
            "_found": first_slice,
            "_last": isnull(f"_until_{stride}"),
        }
        columns = lower_bound | upper_bound | metadata
        if self.column in rows.columns:
            columns[self.column] = first_slice - slice_number % (stride * _FANOUT)
        ranges = self._bounds.filter(slice_number % stride == 0).select(
            *self.keys, *[value.alias(name) for name, value in columns.items()]
        )
        within_lower = (slice_number == 0) | ~_precedes(self.order, list(lower_bound))
        within_upper = col("_last") | _precedes(self.order, list(upper_bound))
        return (
            self._look_up(rows, ranges, within_lower & within_upper)
            .withColumn(self.column, coalesce("_found", lit(_UNSPLIT)))
            .drop(*lower_bound, *upper_bound, *metadata)
        )

    def _look_up(
        self, rows: DataFrame, per_slice: DataFrame, *extra_conditions: Column
    ) -> DataFrame:
        """Broadcast left join to at most ``MAX_SLICES`` rows, on slice id if present, else key."""
        if self.column in rows.columns:
            per_slice, right_aliases = per_slice.drop(*self.keys), {
                self.column: "_their_slice"
            }
            key_conditions = [col(self.column) == col("_their_slice")]
        else:
            right_aliases = {key: f"_their_{key}" for key in self.keys}
            key_conditions = [
                col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
            ]
        lookup = broadcast(per_slice.withColumnsRenamed(right_aliases))
        return rows.join(lookup, [*key_conditions, *extra_conditions], "left").drop(
            *right_aliases.values()
        )


class CountedSlices(KeySlices):
    """``KeySlices`` planned from per-key row ``counts``. Samples only if there is a hot key."""

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        counts: DataFrame,
    ):
        self._counts = counts
        super().__init__(source, keys, order)

    def _plan(self, source: DataFrame, rows_per_slice: int) -> None:
        total, max_count = self._counts.agg(F.sum("count"), F.max("count")).first()
        if (max_count or 0) > rows_per_slice:
            super()._plan(source, rows_per_slice)
        else:
            self._tasks = _choose_sort_partitions(source.sparkSession, total or 0)


def _choose_sort_partitions(spark: SparkSession, rows: float) -> int | None:
    """Return the partition count for sorting this many rows, or None if Spark's default suffices.

    Spark never exceeds its shuffle partition count, regardless of table size. It also coalesces
    partitions down to one per core by compressed size, which is a fraction of the sort's memory use.
    """
    required = math.ceil(rows / get_rows_per_task(spark))
    shuffle_partitions = get_shuffle_partitions(spark)
    if required <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    # A join would override a count below the shuffle partitions, forcing a later scan to reshuffle.
    return max(required, shuffle_partitions)


def _precedes(left: list[str], right: list[str]) -> Column:
    """Test ``left < right`` lexicographically, nulls first, without a struct per comparison."""
    a, b = col(left[0]), col(right[0])
    tie_break = _precedes(left[1:], right[1:]) if len(left) > 1 else lit(False)
    return when(a.eqNullSafe(b), tie_break).otherwise(coalesce(a < b, a.isNull()))
