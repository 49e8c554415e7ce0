"""As-of join: match each row to the nearest earlier and later records in another table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from doorstep.operators.timeline import Timeline, last_known, next_known, previous


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    *,
    same_time: Literal["before", "after"] = "before",
    tie_break: Sequence[str] = (),
    first_of_ties: bool = False,
) -> DataFrame:
    """Add ``before`` and ``after`` structs holding the nearest history entries with the same keys.

    Both DataFrames must contain ``keys`` and ``time_column``; null keys and times never match. An
    entry at exactly a row's time goes to the side given by ``same_time``. Entries with equal times
    are ordered by the ``tie_break`` columns, and with ``first_of_ties`` only the first is used.

    The inputs are unioned and sorted into one timeline, which avoids joining each row to its full
    history. Identical rows cannot be split across tasks, so deduplicate redelivered rows first.
    """
    join_columns = [*keys, time_column]
    tie_aliases = [f"_tie_{name}" for name in tie_break]
    entries = history.dropna(subset=join_columns).select(
        *join_columns,
        lit(same_time == "after").alias("_side"),
        *[col(name).alias(alias) for name, alias in zip(tie_break, tie_aliases)],
        struct(*[name for name in history.columns if name not in keys]).alias("_entry"),
    )
    # The hash lets many rows with the same timestamp be split across slices, avoiding skew.
    probes = rows.withColumns(
        {"_side": lit(same_time == "before"), "_spread": F.hash(*rows.columns)}
    )
    merged = probes.unionByName(entries, allowMissingColumns=True)
    timeline = Timeline(merged, keys, [time_column, "_side", *tie_aliases, "_spread"])

    if first_of_ties:
        entry_time = col("_entry")[time_column]
        merged = timeline.scan(merged, _previous_time=previous(entry_time))
        merged = merged.filter(
            entry_time.isNull() | ~entry_time.eqNullSafe(col("_previous_time"))
        )

    matched = timeline.scan(
        merged, before=last_known("_entry"), after=next_known("_entry")
    )
    after = when(col(time_column).isNotNull(), col("after"))
    return matched.filter(col("_entry").isNull()).select(
        *rows.columns, "before", after.alias("after")
    )
