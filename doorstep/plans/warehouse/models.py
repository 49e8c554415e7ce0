"""Warehouse model definitions and the job that builds them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from doorstep.functions.times import as_utc
from doorstep.plans.history.flow_events import (
    HISTORY_ORDER,
    HISTORY_SOURCES,
    visit_history,
)
from doorstep.plans.members.connections import connection_metrics_sql
from doorstep.plans.members.status import build_daily_status
from doorstep.plans.rules import EXTRACT_TIME
from doorstep.plans.tickets.fields import pivot_tickets
from doorstep.plans.warehouse.dates import date_dimension_sql
from doorstep.scratch import new_scratch_path, short_lived_scratch
from doorstep.sinks.publishing import publish_view
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import SCHEMAS, read_table, table_relation


@dataclass(frozen=True)
class Model:
    """A model's query, its materialization and the SQL aggregate used as its control count.

    Table queries return a DataFrame. View queries return SQL text, which the catalog can persist.
    """

    query: Callable[[BuildContext], DataFrame | str]
    materialization: Literal["table", "view"]
    control: str = "count(*)"
    order: Sequence[str] = ()


class BuildContext:
    """State of one build. Each model is built and published by name once, on first access."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: str,
        run_time: datetime,
        schema: str | None = None,
    ):
        self.spark = spark
        self.run_time = as_utc(run_time)
        self.built: dict[str, DataFrame] = {}
        self._data_dir = data_dir
        self._warehouse = warehouse
        self._prefix = f"{schema}." if schema else ""

    def table(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self._data_dir, name)
        if name not in self.built:
            self.built[name] = self._build(name, MODELS[name])
        return self.built[name]

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def relation(self, name: str) -> str:
        """Return the SQL reference to a source or model, for use in a view definition."""
        if name in SCHEMAS:
            return table_relation(self.spark, self._data_dir, name)
        self.table(name)
        return self._prefix + name

    def _build(self, name: str, model: Model) -> DataFrame:
        if model.materialization == "view":
            publish_view(self.spark, self._prefix + name, model.query(self))
        else:
            target = StoredTable(self.spark, f"{self._warehouse}/{name}", model.order)
            with short_lived_scratch():
                target.replace(model.query(self))
            target.publish(self._prefix + name)
        return self.spark.table(self._prefix + name)


def _build_member_status(build: BuildContext) -> DataFrame:
    (first_day,) = build.table("date_dimension").agg(F.min("date")).first()
    # A run at exactly midnight uses the previous day as its run date.
    run_date = (build.run_time - timedelta(microseconds=1)).date()
    return build_daily_status(
        *build.tables("member_status_log", "members"), first_day, run_date
    )


MODELS = {
    "date_dimension": Model(lambda build: date_dimension_sql(), "view"),
    "member_status_daily": Model(_build_member_status, "table"),
    "pair_connection_metrics": Model(
        lambda build: connection_metrics_sql(
            build.relation("members"), build.relation("visits")
        ),
        "view",
        control="count(distinct member_id)",
    ),
    "tickets_wide": Model(
        lambda build: pivot_tickets(
            *build.tables("issue_field_history", "lookups", "members")
        ),
        "table",
    ),
    "visit_flow_events": Model(
        lambda build: visit_history(
            *build.tables(*HISTORY_SOURCES), run_time=build.run_time
        ),
        "table",
        control="count(distinct event_id) filter (where event_source = 'visit_event')",
        order=HISTORY_ORDER,
    ),
}


def warehouse_models_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    run_time: datetime = EXTRACT_TIME,
    models: Sequence[str] = tuple(MODELS),
    schema: str | None = None,
) -> DataFrame:
    """Build the selected models (default: all) and their dependencies, and return control counts.

    Tables are stored under ``warehouse``. Each is replaced atomically, so a failed run leaves the
    previous build readable. Models are published to the catalog's ``schema``, or as temporary
    views if no schema is given.
    """
    if not models or not set(models) <= set(MODELS):
        raise ValueError(f"choose models from {', '.join(MODELS)}, not {list(models)}")
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    build = BuildContext(spark, data_dir, warehouse, run_time, schema)
    build.tables(*models)
    control_counts = [
        df.select(
            lit(name).alias("model"),
            lit(MODELS[name].materialization).alias("materialization"),
            expr(MODELS[name].control).alias("control_count"),
        )
        for name, df in build.built.items()
    ]
    return reduce(DataFrame.union, control_counts)
