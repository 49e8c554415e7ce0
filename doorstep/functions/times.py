"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_dt_interval,
    regexp_replace,
    signum,
    trunc,
    unix_micros,
    when,
)

from doorstep.functions import ColumnOrName, as_column

_EPOCH = date(1970, 1, 1)

# ISO 8601 date or date-time. Groups: date, time of day, offset sign, offset hours, offset minutes.
_ISO_8601 = (
    r"\A(\d{4}-\d\d-\d\d)"
    r"(?:([T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)


def as_utc(value: datetime | date) -> datetime:
    """Convert to a naive UTC datetime. Dates become midnight; naive inputs are assumed UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a timezone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp(_EPOCH) + unix_micros(ts) * lit(timedelta(microseconds=1))


def exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds from ``start`` to ``end`` as a decimal, so sums have no rounding error."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return exact_seconds_between(start, end).cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / 60


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return seconds_between(start, end) / 3600


def tenths_of_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration in tenths of a minute, rounded half away from zero."""
    # Rounding midpoints fall on whole seconds, so truncating first does not affect the result.
    whole_seconds = (as_column(end) - as_column(start)).cast("long")
    return (whole_seconds / 6 + signum(whole_seconds) / 2).cast("long")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return floor(exact_seconds_between(timestamp(_EPOCH), ts)).cast("long")


def day_of(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def week_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(day_of(ts), "week")


def month_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(ts), "month")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or date-time to UTC. Other formats and invalid dates return null.

    A plain cast would ignore the offset and accept partial dates such as ``2022``.
    """
    text = as_column(text)
    local_ts = regexp_replace(text, _ISO_8601, "$1$2").try_cast("timestamp_ntz")
    # Prepend a zero so a missing offset still parses: each failed cast incurs a JVM exception.
    offset_hours = regexp_replace(text, _ISO_8601, r"$3\0$4").try_cast("int")
    offset_minutes = regexp_replace(text, _ISO_8601, r"$3\0$5").try_cast("int")
    utc_ts = local_ts - make_dt_interval(hours=offset_hours, mins=offset_minutes)
    return when(
        text.rlike(_ISO_8601), when(text.endswith("Z"), local_ts).otherwise(utc_ts)
    )
