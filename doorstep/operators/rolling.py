"""Rolling means over a fixed number of rows, per key or over a global ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    nullifzero,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from doorstep.functions import constant
from doorstep.operators.timeline import Timeline, key_sum, row_number
from doorstep.scratch import materialize

# Each block overlaps the previous block by one window, which adds about 1% more rows.
_WINDOWS_PER_BLOCK = 100


def rolling_means(
    df: DataFrame,
    order: Sequence[str],
    measures: Mapping[str, str],
    window: int,
    min_count: int,
    *,
    keys: Sequence[str] = (),
    skip_zeros: bool = False,
) -> DataFrame:
    """Add the mean of each measure over the current row and the ``window - 1`` preceding rows.

    ``measures`` maps output column names to input columns. A mean of fewer than ``min_count``
    values is null. With ``skip_zeros``, zero represents missing data in both input and output. The
    oldest ``window`` rows are a warm-up period and are dropped; ``recency_rank`` ranks the
    remaining rows from newest to oldest.

    Rows are numbered and partitioned into blocks that overlap by one window, so even a global
    ordering is processed in parallel.
    """
    if not 0 <= min_count <= window or window < 1:
        raise ValueError(
            f"need window >= 1 and 0 <= min_count <= window: {window}, {min_count}"
        )
    block_size = window * _WINDOWS_PER_BLOCK
    row_num = col("_number")
    primary_block = floor(row_num / block_size)
    last_block = floor((row_num + window - 1) / block_size)
    frame = (
        Window.partitionBy(*keys, "_block").orderBy(row_num).rowsBetween(1 - window, 0)
    )

    def compute_mean(measure: str) -> Column:
        value = nullifzero(measure) if skip_zeros else col(measure)
        result = when(count(value).over(frame) >= min_count, avg(value).over(frame))
        return zeroifnull(result) if skip_zeros else result

    return (
        (
            _add_row_numbers_by_key(df, keys, order)
            if keys
            else _add_global_row_numbers(df, order)
        )
        .withColumn("_block", explode(sequence(primary_block, last_block)))
        .repartition(*keys, "_block")
        .withColumns(
            {name: compute_mean(measure) for name, measure in measures.items()}
        )
        .filter((col("_block") == primary_block) & (row_num > window))
        .withColumn("recency_rank", col("_total") - row_num + 1)
        .drop("_number", "_total", "_block")
    )


def _add_row_numbers_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    timeline = Timeline(df, keys, order)
    return timeline.scan(df, _number=row_number(), _total=key_sum(lit(1))).drop(
        timeline.column
    )


def _add_global_row_numbers(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number rows within sorted range partitions, materialize them, and add partition offsets."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(ordered.withColumn("_number", monotonically_increasing_id()))
    # The id stores the partition id in its upper bits and the row index in its lower 33 bits.
    partition_id = shiftright("_number", 33)
    row_index = col("_number") % 2**33
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = constant(list(accumulate(ordered_sizes, initial=1)), "array<long>")
    return numbered.withColumns(
        {
            "_number": offsets[partition_id] + row_index,
            "_total": lit(sum(sizes.values())),
        }
    )
