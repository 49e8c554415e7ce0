"""File utilities for Hadoop-compatible file systems (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions import quoted


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parquet_relation_sql(path: str, subpaths: Sequence[str] = ()) -> str:
    """Return the SQL relation for a Parquet path, optionally restricted to ``subpaths``."""
    glob_suffix = f"/{{{','.join(subpaths)}}}" if subpaths else ""
    return f"parquet.{quoted(escape_glob(path) + glob_suffix)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of a task output directory, raising if it is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into a directory, creating the directory if needed. Never overwrites."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, f"{folder}/{source_path.getName()}")
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {path} into {folder}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically by renaming a temporary file. Raise if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another run")


class TempFolder:
    """A uniquely named temporary directory under ``parent``, deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "doorstep"):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def is_input_within_size(df: DataFrame, limit_bytes: int) -> bool:
    """Check that ``df`` has input files totalling at most ``limit_bytes``. Runs no Spark job."""
    # Iterate over the JVM array lazily so that large tables short-circuit after a few files.
    uris = df._jdf.inputFiles()
    for uri in uris:
        fs, hadoop_path = _get_fs_and_path(df.sparkSession, unquote(uri))
        limit_bytes -= fs.getFileStatus(hadoop_path).getLen()
        if limit_bytes < 0:
            return False
    return len(uris) > 0
