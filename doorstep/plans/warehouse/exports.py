"""CSV exports of analyst-written SQL reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.times import as_utc
from doorstep.plans.rules import EXTRACT_TIME
from doorstep.scratch import new_scratch_path
from doorstep.sources.csv_files import read_csv_output, write_csv
from doorstep.sources.tables import query_sources

SERVICE_STATEMENT = Path(__file__).with_name("reports") / "service_statement.sql"


def export_report(
    spark: SparkSession,
    data_dir: str,
    sql_file: str,
    output: str,
    values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL file against the source tables and overwrite ``output`` with the result as CSV.

    Each named parameter, such as ``:cutoff``, needs an entry in ``values``. Returns the exported
    rows.
    """
    report = query_sources(
        spark, data_dir, Path(sql_file).read_text(encoding="utf-8"), values
    )
    write_csv(report, output, mode="replace")
    return read_csv_output(spark, output, report.schema)


def sql_report_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = EXTRACT_TIME,
    unsettled_days: int = 15,
) -> DataFrame:
    """Export each organization's monthly service statement, first provisionally and then in full.

    The provisional export excludes the last ``unsettled_days`` and is kept if the full one fails.
    """
    output = output or new_scratch_path(spark, "service_statement")
    for cutoff in (run_time - timedelta(unsettled_days), run_time):
        params = {"cutoff": as_utc(cutoff).isoformat()}
        statement = export_report(
            spark, data_dir, str(SERVICE_STATEMENT), output, params
        )
    return statement
