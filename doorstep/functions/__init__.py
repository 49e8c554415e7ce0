"""Column expressions that use only Spark built-in functions and run in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it can be selected even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: object, schema: str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM as JSON in a single call."""
    return from_json(lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or its lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]
