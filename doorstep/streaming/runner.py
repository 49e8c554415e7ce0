"""Stream landing files and apply each micro-batch to a stored table exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.scratch import materialize, short_lived_scratch
from doorstep.sinks.stored_table import Progress, StoredTable
from doorstep.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000


def read_landing_stream(
    spark: SparkSession, landing: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a source table's landing files, oldest first, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{landing.rstrip('/')}/{table}")


def is_batch_applied(table: StoredTable, progress: Progress) -> bool:
    return table.exists() and table.progress()["batch"] >= progress["batch"]


def read_affected_partitions(
    batch: DataFrame, table: StoredTable, day_col: str
) -> DataFrame:
    """Read the table's partitions for the days present in the batch, including a null day."""
    days = {value for (value,) in batch.select(day_col).distinct().collect()}
    return table.read(days.__contains__)


def run_batches(
    stream: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, Progress], None],
    *,
    store: Callable[[DataFrame, Progress], DataFrame] | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run each available micro-batch through ``store``, ``reduce`` and ``apply_batch``, then stop.

    ``apply_batch`` must finish by committing to ``table`` with the progress it receives. Spark may
    replay a batch after a failure, and the committed progress is used to detect the replay. The
    checkpoint is stored in the table's directory because neither is valid without the other.

    ``store`` is for jobs that persist their raw input and so need no scratch copy of it. It must
    also be idempotent on replay, and returns the stored rows for the next step.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        progress = {"batch": batch_id}
        if not is_batch_applied(table, progress):
            with short_lived_scratch():
                batch = store(batch, progress) if store else batch
                apply_batch(
                    materialize(reduce(batch) if reduce else batch, table.spark),
                    progress,
                )

    query = (
        stream.writeStream.foreachBatch(apply_once)
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not table.exists():
        # No data has arrived yet. Apply an empty batch so that readers find an empty table.
        apply_once(table.spark.createDataFrame([], stream.schema), -1)
