"""Cleaning, masking and labelling of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substr, trim, when

from doorstep.functions import ColumnOrName, as_column


def unquote(text: ColumnOrName) -> Column:
    """Remove all double quotes, then trim leading and trailing spaces."""
    return trim(replace(as_column(text), lit('"')))


def extract_after_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Return the substring after ``prefix``, or null if the text does not start with it."""
    text = as_column(text)
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1)))


def mask(value: ColumnOrName, label: str) -> Column:
    """Replace a sensitive value with ``label``, preserving nulls."""
    return when(as_column(value).isNotNull(), label)


def count_label(count: ColumnOrName, cap: int = 3) -> Column:
    """Format a count, with ``cap`` and above in one bucket: '0', '1', '2', '≥3'."""
    count = as_column(count)
    return when(count >= cap, f"≥{cap}").otherwise(count.cast("string"))


def transition_label(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Format a transition as 'before -> after', or return null if either value is null."""
    return concat(as_column(before), lit(" -> "), as_column(after))
