"""Combine CSV files with different headers, and write CSV that round-trips."""

from __future__ import annotations

import uuid
from fnmatch import fnmatch
from functools import reduce
from itertools import chain, count
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    lit,
    raise_error,
    regexp_count,
    regexp_replace,
    udf,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from doorstep import files
from doorstep.functions import quoted
from doorstep.sources.file_scanners import csv_header
from doorstep.task_files import distribute_files

# RFC 4180 with a header. Spark's defaults would trim whitespace and treat backslashes as escapes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_PART_FILE_GLOB = "part-*-c[0-9][0-9][0-9].csv"
_QUOTED_FIELD_PATTERN = r'(?<![^,\r\n])(?:"[^"]*+")++'


def write_csv(
    df: DataFrame, folder: str, mode: Literal["error", "append", "replace"] = "error"
) -> None:
    """Write CSV files with headers to a new folder, or append to or replace existing output.

    Replace mode deletes nothing. Once the new files are complete, existing Spark part files are
    archived under ``_replaced/``, which readers skip. Other files are left in place.
    """
    if len(df.columns) == 1:
        # A single null would become a blank line, which readers skip. Empty strings are quoted.
        df = df.select(col(quoted(df.columns[0])).cast("string")).fillna("")
    writer = df.write.options(**_CSV_OPTIONS)
    spark = df.sparkSession
    if mode != "replace":
        writer.csv(folder, mode=mode)
        return

    staging = files.TempFolder(spark, folder, prefix="_draft")
    writer.csv(f"{staging.path}/new")
    archive = f"{folder}/_replaced/{uuid.uuid4().hex}"
    for source, target in ((folder, archive), (f"{staging.path}/new", folder)):
        for name in files.list_names(spark, source):
            if fnmatch(name, _PART_FILE_GLOB):
                files.move(spark, f"{source}/{name}", target)
    staging.remove()


def read_csv_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with its original schema. Empty strings are read as nulls."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, pathGlobFilter=_PART_FILE_GLOB
    )
    return reader.schema(schema).csv(files.escape_glob(folder))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files and union them by column name (case-insensitive).

    All values are read as strings. Empty values and columns missing from a row or file are null. A
    row with more fields than its header fails the read. Files that share a header are scanned
    together, so the query plan grows with the number of distinct headers rather than files.
    """
    group_dfs = [
        _read_file_group(spark, _normalize_header(header), paths)
        for header, paths in _group_files_by_header(spark, folder)
    ]
    if not group_dfs:
        raise FileNotFoundError(f"no *.csv file with a header in {folder}")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), group_dfs
    )


def combine_csv_files(
    spark: SparkSession,
    folder: str,
    output: str,
    drop_repeats: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Combine a folder's CSV files into one CSV output with the union of their columns."""
    df = read_csv_folder(spark, folder)
    write_csv(
        df.distinct() if drop_repeats else df, output, "replace" if replace else "error"
    )
    return read_csv_output(spark, output, df.schema)


def _read_file_group(
    spark: SparkSession, columns: list[str], paths: list[str]
) -> DataFrame:
    # Spark drops extra fields, but reports any row with the wrong field count as a corrupt record.
    corrupt_col = f"misfit_{uuid.uuid4().hex}"
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, corrupt_col)]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord=corrupt_col
    )
    df = reader.schema(schema).csv([files.escape_glob(path) for path in paths])

    delimiter_count = regexp_count(
        regexp_replace(corrupt_col, _QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    error_message = format_string(
        "the row of %s that begins with '%s' has more fields than the header",
        "_metadata.file_path",
        quoted(columns[0]),
    )
    is_valid = when(
        delimiter_count >= len(columns), raise_error(error_message)
    ).otherwise(True)
    return df.filter(is_valid).drop(corrupt_col)


def _group_files_by_header(
    spark: SparkSession, folder: str
) -> list[tuple[list[str], list[str]]]:
    """Group file paths by header. Executors read only the first record of each file."""
    header = udf(csv_header, "array<string>", useArrow=False)("path").alias("header")
    groups_df = (
        distribute_files(spark, folder, "*.csv")
        .groupBy(header)
        .agg(collect_list("path"))
    )
    return sorted(
        (header, sorted(paths)) for header, paths in groups_df.collect() if header
    )


def _normalize_header(header: list[str]) -> list[str]:
    """Return unique column names, naming blanks by position and numbering duplicates."""
    names: dict[str, str] = {}
    for index, raw_name in enumerate(header):
        base_name = raw_name or f"unnamed_{index}"
        candidates = chain(
            [base_name], (f"{base_name}.{suffix}" for suffix in count(1))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())
