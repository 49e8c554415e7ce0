"""Slowly changing dimensions (SCD Type 2). Open versions have a null ``valid_to``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from doorstep.functions.times import timestamp
from doorstep.operators.joins import anti_join
from doorstep.scratch import materialize_if_needed


def advance_versions(
    history: DataFrame,
    current: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Apply an SCD Type 2 merge: close changed versions and insert ones for new or changed keys.

    ``history`` has the key, the tracked columns, ``valid_from`` and ``valid_to``; ``current`` has
    one row per key. Keys missing from ``current`` keep their versions. Duplicates are dropped.
    """
    history = materialize_if_needed(
        history.select(key, *tracked_cols, "valid_from", "valid_to").distinct()
    )
    current = materialize_if_needed(current.select(key, *tracked_cols))
    has_changed = col("_now") != struct(*tracked_cols)
    updated_history = (
        history.join(
            current.select(key, struct(*tracked_cols).alias("_now")), key, "left"
        )
        .withColumn(
            "valid_to", coalesce("valid_to", when(has_changed, timestamp(run_time)))
        )
        .drop("_now")
    )
    open_versions = history.filter(isnull("valid_to")).select(key, *tracked_cols)
    new_versions = anti_join(current, open_versions).withColumn(
        "valid_from", timestamp(run_time)
    )
    return updated_history.unionByName(
        new_versions, allowMissingColumns=True
    ).distinct()
