"""Helper vehicle history, stored as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from doorstep.operators.latest import latest_per_key
from doorstep.operators.versions import advance_versions
from doorstep.plans.rules import EXTRACT_TIME
from doorstep.scratch import new_scratch_path
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.tables import read_tables


def helper_snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Merge the current state of the accounts table into the stored vehicle history.

    The first run is seeded from ``helper_snapshots``; later runs update the stored history.
    """
    snapshots, accounts = read_tables(spark, data_dir, "helper_snapshots", "accounts")
    table = StoredTable(spark, target or new_scratch_path(spark, "helper_history"))
    current = latest_per_key(
        accounts.filter(isnotnull("helper_id")), ["helper_id"], ["id"]
    )
    history = table.read() if table.exists() else snapshots
    table.replace(
        advance_versions(history, current, "helper_id", ["vehicle"], run_time)
    )
    return table.read()
