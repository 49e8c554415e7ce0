"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, ranking nulls last. Null keys compare equal.

    Spark applies the top-1 limit before and after the shuffle, so a hot key sends one row per task.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order))
    ranked = df.withColumn("_rank", row_number().over(latest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")
