"""Staging models: source views with lowercase column names and PII columns excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.columns import lower_case_except, lower_case_projection
from doorstep.sinks.publishing import publish_view
from doorstep.sources.tables import table_relation


def publish_source_model(
    source: DataFrame, name: str, exceptions: Sequence[str] = ()
) -> DataFrame:
    """Create a temp view of the source with lowercase column names, excluding ``exceptions``."""
    lower_case_except(source, exceptions).createOrReplaceTempView(name)
    return source.sparkSession.table(name)


def stage_source(
    spark: SparkSession,
    data_dir: str,
    table: str,
    exceptions: Sequence[str] = (),
    schema: str | None = None,
) -> DataFrame:
    """Publish a table in ``data_dir`` as the view ``src_<table>``, excluding the given columns.

    If ``schema`` is given, the view is persisted in the catalog and outlives the session.
    """
    view_name = f"{schema}.src_{table}" if schema else f"src_{table}"
    source = table_relation(spark, data_dir, table)
    columns = lower_case_projection(
        spark.sql(f"SELECT * FROM {source}").columns, exceptions
    )
    publish_view(spark, view_name, f"SELECT {', '.join(columns)} FROM {source}")
    return spark.table(view_name)
