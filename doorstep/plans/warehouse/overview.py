"""A daily service overview that reads only published models, by their catalog names."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from doorstep.functions.times import day_of
from doorstep.plans.rules import EXTRACT_TIME
from doorstep.plans.warehouse.models import MODELS, BuildContext
from doorstep.scratch import new_scratch_path
from doorstep.sinks.publishing import create_schema


def daily_overview(spark: SparkSession, schema: str) -> DataFrame:
    """Count active members, visits with events, new pairs and incidents for each calendar day."""

    def count_by_day(
        model: str, time_column: str, alias: str, count_expr: Column
    ) -> DataFrame:
        df = spark.table(f"{schema}.{model}")
        return df.groupBy(day_of(time_column).alias("date")).agg(
            count_expr.alias(alias)
        )

    is_active = col("eod_state_clean") == "active"
    num_visits = count_distinct("visit_id")
    num_pairs = count_distinct("member_id", "helper_id")
    daily_counts = [
        count_by_day(
            "member_status_daily", "date", "active_members", count_if(is_active)
        ),
        count_by_day(
            "visit_flow_events", "event_inserted_at", "visits_with_events", num_visits
        ),
        count_by_day(
            "pair_connection_metrics", "valid_from", "pairs_connected", num_pairs
        ),
        count_by_day("tickets_wide", "incident_date_time", "incidents", count("*")),
    ]
    calendar = spark.table(f"{schema}.date_dimension")
    overview = reduce(
        lambda acc, df: acc.join(df, "date", "left"), daily_counts, calendar
    )
    return overview.fillna(0, [df.columns[-1] for df in daily_counts])


def published_daily_overview(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    schema: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Publish all warehouse models in a schema, and read the daily overview from a new session.

    If ``schema`` is omitted, a unique one is created so that no existing models are overwritten.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    schema = schema or f"trial_{uuid.uuid4().hex}"
    create_schema(spark, schema, f"{warehouse}/{schema}.db")
    BuildContext(spark, data_dir, warehouse, run_time, schema).tables(*MODELS)
    return daily_overview(spark.newSession(), schema)
