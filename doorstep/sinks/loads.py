"""Utilities for scheduled loads: date ranges, load timestamps and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from doorstep.functions import quoted
from doorstep.functions.times import timestamp, to_utc_ntz
from doorstep.sinks.stored_table import Progress, StoredTable

LOAD_TIME_COLUMN = "UPDATED_AT"


@dataclass(frozen=True)
class DayRange:
    """A half-open range ``[start, end)`` of days before a run; offset 0 is the run date."""

    start: int
    end: int

    def __post_init__(self):
        if not 0 <= self.start < self.end:
            raise ValueError(
                f"day offsets need 0 <= start < end, not [{self.start}, {self.end})"
            )

    @classmethod
    def last(cls, num_days: int) -> DayRange:
        """Return the range of the last ``num_days`` days, including the run date."""
        return cls(0, num_days)

    @classmethod
    def since(cls, start_date: date, run_date: date) -> DayRange:
        """Return the range from ``start_date`` through ``run_date``, inclusive."""
        return cls(0, (run_date - start_date).days + 1)

    def dates(self, run_date: date) -> tuple[date, date]:
        """Return the first and last dates in the range, both inclusive."""
        return run_date - timedelta(self.end - 1), run_date - timedelta(self.start)

    def covers(self, column: str, run_date: date) -> Column:
        """Return a plain range filter on a timestamp column, which allows predicate pushdown."""
        first, last = self.dates(run_date)
        event_time = col(column)
        return (event_time >= timestamp(first)) & (
            event_time < timestamp(last + timedelta(1))
        )


def format_for_warehouse(df: DataFrame, load_time: datetime) -> DataFrame:
    """Uppercase column names, convert timestamps to UTC ``timestamp_ntz``, add ``UPDATED_AT``."""

    def format_column(name: str, data_type: str) -> Column:
        value = col(quoted(name))
        return (to_utc_ntz(value) if data_type == "timestamp" else value).alias(
            name.upper()
        )

    columns = [format_column(name, data_type) for name, data_type in df.dtypes]
    return df.select(*columns).withColumn(LOAD_TIME_COLUMN, timestamp(load_time))


def upsert_latest(
    target: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    version_column: str,
    progress: Progress | None = None,
) -> None:
    """Upsert a batch, keeping the row with the highest version per key; null versions rank last.

    Ties are broken by the remaining columns, left to right in descending order, so the result
    does not depend on how rows were batched, ordered or duplicated.
    """
    tie_breakers = [
        name for name in batch.columns if name not in (*keys, version_column)
    ]
    order = ", ".join(
        f"{quoted(name)} DESC NULLS LAST" for name in (version_column, *tie_breakers)
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order})"
    dedup_sql = f"SELECT * EXCEPT (_rank) FROM (SELECT *, {rank} _rank FROM {{rows}}) WHERE _rank = 1"
    target.merge(batch, keys, dedup_sql, progress)
