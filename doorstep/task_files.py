"""Streaming file I/O on shared storage for Spark tasks, using Arrow file systems."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distribute_files(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame:
    """List each matching non-empty file's ``path``, partitioned by size, without opening it."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(directory).select("path")


def open_file(path: str, decompress: bool = False) -> pa.NativeFile:
    """Open a file by URI, including its scheme.

    The file is seekable unless ``decompress`` is set, which infers the codec from the extension.
    """
    file_system, location = _resolve_filesystem(path)
    if decompress:
        return file_system.open_input_stream(location, compression="detect")
    return file_system.open_input_file(location)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    A failed task leaves only a temporary file, whose underscore prefix hides it from Spark's
    readers. The retry writes the file again.
    """
    file_system, location = _resolve_filesystem(path)
    parent_dir = location.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
