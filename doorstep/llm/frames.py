"""DataFrame and column helpers shared by the corpus operators. All run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

from doorstep.functions import let, quoted

MAX_BROADCAST_ROWS = 500_000


def coalesce_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a bigint."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Doubling the stride at each step costs O(n log n), whereas appending to an array is O(n²).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(size(array) + 1))
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns with the same names.

    The struct is evaluated once per row because Spark does not push filters or projections on its
    fields below the generator.
    """
    fields = inline(F.array(struct_col))
    field_names = rows.select(fields).columns
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = [
        quoted(name) for name in rows.columns if name.lower() not in replaced_names
    ]
    return rows.select(*passthrough_cols, fields)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count. Expects a materialized DataFrame with narrow, fixed-width rows.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    /,
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``, partitioned by ``keys``.

    Rows are ordered by ``bucket``, then by ``order``. Each window partition holds only one bucket,
    or one subtotal row per bucket. Keys and buckets must not be null. ``rows`` is scanned twice.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_keys = [*keys, unique_column_name(rows, "stretch")]
    offset_cols = {name: unique_column_name(rows, f"carried_{name}") for name in values}
    rows = rows.withColumn(bucket_keys[-1], bucket)
    subtotals_df = rows.groupBy(*bucket_keys).agg(
        *[F.sum(values[n]).alias(c) for n, c in offset_cols.items()]
    )
    offsets_df = subtotals_df.withColumns(
        {c: sum_preceding(col(c), keys, bucket_keys[-1:]) for c in offset_cols.values()}
    )
    prefix_sums = {
        n: col(c) + sum_preceding(values[n], bucket_keys, order)
        for n, c in offset_cols.items()
    }
    return (
        rows.join(offsets_df, bucket_keys)
        .withColumns(prefix_sums)
        .drop(bucket_keys[-1], *offset_cols.values())
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
