"""Aggregates that return null or zero instead of failing on empty or degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
)

from doorstep.functions import ColumnOrName, as_column


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def share(condition: ColumnOrName) -> Column:
    """Return the fraction of rows in a group that satisfy a condition."""
    return avg(is_true(condition).cast("int"))


def last_non_null(value: ColumnOrName, order_by: Column) -> Column:
    """Return the last non-null value when ordered by ``order_by``."""
    value = as_column(value)
    return max_by(value, when(value.isNotNull(), order_by))


def first_non_null(value: ColumnOrName, order_by: Column) -> Column:
    """Return the first non-null value when ordered by ``order_by``."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), order_by))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    both_non_null = as_column(x).isNotNull() & as_column(y).isNotNull()
    x = when(both_non_null, as_column(x))
    y = when(both_non_null, as_column(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
