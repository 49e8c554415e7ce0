"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from doorstep.operators.timeline import Timeline, key_sum, running_sum
from doorstep.scratch import materialize_if_needed


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean`` and named percentiles and sums per group.

    Percentiles ignore nulls and interpolate linearly. Spark's built-in ``percentile`` collects a
    group's distinct values in one task; this function counts and ranks them across tasks instead.
    """
    sums = sums or {}
    value_counts = materialize_if_needed(
        df.groupBy(*keys, value_col).agg(
            count("*").alias("_rows"),
            count(value_col).alias("_values"),
            *[F.sum(amount).alias(name) for name, amount in sums.items()],
        )
    )
    ranked = Timeline(value_counts, keys, [value_col]).scan(
        value_counts, _through=running_sum("_values"), _total=key_sum("_values")
    )

    def compute_percentile(fraction: float) -> Column:
        rank = (col("_total") - 1) * fraction
        low = F.min(when(col("_through") > floor(rank), col(value_col)))
        high = F.min(when(col("_through") > ceil(rank), col(value_col)))
        return low + (high - low) * F.max(rank - floor(rank))

    return ranked.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_values").alias("value_count"),
        try_divide(F.sum(col(value_col) * col("_values")), F.sum("_values")).alias(
            "mean"
        ),
        *[
            compute_percentile(fraction).alias(name)
            for name, fraction in percentiles.items()
        ],
        *[F.sum(name).alias(name) for name in sums],
    )
