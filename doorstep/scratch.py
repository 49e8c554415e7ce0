"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from doorstep import files
from doorstep.session import setting

SLICE_ROWS_SETTING = "spark.doorstep.sliceRows"
DEFAULT_SLICE_ROWS = 200_000
TASK_ROWS_SETTING = "spark.doorstep.taskRows"
DEFAULT_TASK_ROWS = 400_000
_STORED_BYTES_PER_ROW = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_folders: WeakKeyDictionary[DataFrame, files.TempFolder] = (
    WeakKeyDictionary()
)
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target average number of rows for a task to sort, across all of its keys."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def is_small(frame: DataFrame) -> bool:
    """Check whether a DataFrame's total input file size is within the estimated size of a slice."""
    return files.is_input_within_size(
        frame, get_rows_per_slice(frame.sparkSession) * _STORED_BYTES_PER_ROW
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doorstep-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> files.TempFolder:
    folder = files.TempFolder(spark, _get_checkpoint_dir(spark))
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts at most as long as the application."""
    return f"{_create_scratch_folder(spark).path}/{name}"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Remove the scratch folders created inside this context when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame and read it back, optionally in another session, to truncate its lineage.

    Parquet is used instead of ``checkpoint()`` because it allows column pruning downstream and
    gives the planner a size estimate for join selection. ``options`` go to the Parquet writer.
    """
    spark = spark or frame.sparkSession
    return _store(frame, spark, _create_scratch_folder(spark), **options)


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of several jobs, then delete their scratch data and shuffle files."""
    folder = _create_scratch_folder(spark)
    with short_lived_scratch(), setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        return _store(steps(), spark, folder)


def release(*frames: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames, which must not be read afterwards."""
    for frame in frames:
        _materialized_folders.pop(frame).remove()


def materialize_if_needed(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless already materialized or cheaper to recompute."""
    return (
        frame
        if frame in _materialized_folders or is_small(frame)
        else materialize(frame)
    )


def _store(
    frame: DataFrame, spark: SparkSession, folder: files.TempFolder, **options: str
) -> DataFrame:
    path = f"{folder.path}/rows"
    frame.write.options(**options).parquet(path)
    materialized = spark.read.schema(frame.schema).parquet(path)
    _materialized_folders[materialized] = folder
    return materialized
