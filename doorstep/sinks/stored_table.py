"""A versioned Parquet table with atomic commits.

Overwriting a Parquet folder loses the table if the job fails mid-write, and Spark cannot overwrite
a folder that it is reading. Each commit therefore writes a new folder under ``data/``, followed by
a numbered manifest under ``versions/`` that lists the table's folders and files. Readers use the
latest manifest. Nothing is ever deleted: ``unused_files`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import StructType

from doorstep import files
from doorstep.functions import quoted
from doorstep.operators.joins import semi_join, anti_join
from doorstep.scratch import is_small, materialize_if_needed
from doorstep.sinks.publishing import publish_folder, publish_view

Progress = Mapping[str, str | int]
DayFilter = Callable[[date | None], bool]

# Compact merged batches once their combined size reaches this multiple of the oldest one's size.
_GROWTH_FACTOR = 4
_DAY_PARTITION_COLUMN = "stored_day"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    paths: list[str] = field(default_factory=list)
    progress: Progress = field(default_factory=dict)
    resolution: str | None = None
    """The merge-on-read query that readers must apply while a key may appear in multiple paths."""


class StoredTable:
    """A table at ``path``, created on its first commit. Concurrent writers are not supported.

    With ``order``, rows are range-partitioned and sorted on write to enable file skipping.
    Alternatively, ``partition_by`` partitions the table by a date column. Each commit can record
    ``progress``, such as a source offset, atomically with its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[Column | str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._order = [
            asc_nulls_last(key) if isinstance(key, str) else key for key in order
        ]
        self._partition_by = partition_by
        self._known = _Version()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which is the number of commits so far."""
        return self._current().number

    def progress(self) -> Progress:
        return self._current().progress

    def read(self, day_filter: DayFilter | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned by day. Later commits do not affect it."""
        version = self._existing()
        paths = [
            path
            for path in version.paths
            if day_filter is None or day_filter(_parse_partition_day(path))
        ]
        return self._resolve(self._read(version, paths), version.resolution)

    def read_changed_days(self, is_new_col: str) -> DataFrame:
        """Read the partitions the latest commit added to, flagging its rows in ``is_new_col``."""
        version = self._existing()
        added_paths = set(version.paths) - set(self._load(version.number - 1).paths)
        commit_dir = next(iter(added_paths), "").partition("/")[0]
        df = self.read(set(map(_parse_partition_day, added_paths)).__contains__)
        return df.withColumn(
            is_new_col, F.col("_metadata.file_path").contains(commit_dir)
        )

    def publish(self, name: str) -> None:
        """Register the current snapshot in the Spark catalog as ``schema.name``."""
        version = self._existing()
        schema = StructType.fromJson(version.schema)
        data_dir = files.qualify_path(self.spark, f"{self.path}/data")
        if len(version.paths) == 1:
            publish_folder(self.spark, name, f"{data_dir}/{version.paths[0]}", schema)
            return
        relation = files.parquet_relation_sql(data_dir, version.paths)
        if not version.paths:
            relation = (
                f"(SELECT inline(CAST(array() AS array<{schema.simpleString()}>)))"
            )
        query = version.resolution or "SELECT * FROM {rows}"
        publish_view(self.spark, name, query.format(rows=relation))

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        self._commit(self._current(), df, self._write(df), progress)

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        to_version: int | None = None,
    ) -> None:
        """Append rows. If ``to_version`` is given, roll back any data committed after it."""
        version = self._accepting(df)
        base = version if to_version is None else self._load(to_version)
        self._commit(
            version, df, base.paths + self._write(df), progress, base.resolution
        )

    def replace_days(self, day_filter: DayFilter, df: DataFrame) -> None:
        """Overwrite the matching day partitions with ``df``, without reading existing data."""
        version = self._accepting(df)
        retained_paths = [
            path for path in version.paths if not day_filter(_parse_partition_day(path))
        ]
        self._commit(version, df, retained_paths + self._write(df), None)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_sql: str,
        progress: Progress | None = None,
    ) -> None:
        """Upsert ``df``, using the query ``merge_sql`` to combine ``{rows}`` that share a key.

        An ordered table uses copy-on-write: it is clustered so that a batch's keys fall in few
        files, which are rewritten. This may evaluate ``df`` twice. Other tables use merge-on-read
        and only store the batch, so the query must also accept its own output. Compaction is
        size-tiered: over n merges, a row is rewritten about log n times.
        """
        version = self._accepting(df)
        if self._order and version.number:
            retained_paths, merged_df = self._merge_into_files(
                version, df, keys, merge_sql
            )
            self._commit(version, df, retained_paths + self._write(merged_df), progress)
            return
        paths = version.paths + self._write(self._resolve(df, merge_sql))
        if tier := self._full_tier(paths):
            compacted_df = self._resolve(self._read(version, tier), merge_sql)
            paths = paths[: -len(tier)] + self._write(compacted_df)
        self._commit(
            version, df, paths, progress, merge_sql if len(paths) > 1 else None
        )

    def unused_files(self) -> list[str]:
        """List data files left by old versions and failed runs. Do not call during a write."""
        version = self._current()
        folders = files.list_names(self.spark, f"{self.path}/data")
        unused = self._files(folders) - self._files(version.paths)
        return [f"{self.path}/data/{name}" for name in sorted(unused)]

    def _full_tier(self, paths: list[str]) -> list[str]:
        sizes = [files.size(self.spark, f"{self.path}/data/{path}") for path in paths]
        full_tiers = (
            paths[i:]
            for i, size in enumerate(sizes[:-1])
            if sum(sizes[i:]) >= _GROWTH_FACTOR * size
        )
        return next(full_tiers, [])

    def _merge_into_files(
        self, version: _Version, df: DataFrame, keys: Sequence[str], merge_sql: str
    ) -> tuple[list[str], DataFrame]:
        """Return the paths unaffected by the keys in ``df`` and the merged rows of all others."""
        stored_df = self._read(version, version.paths)
        if version.resolution or is_small(stored_df):
            return [], self._resolve(stored_df.unionByName(df), merge_sql)
        changed_keys = materialize_if_needed(df.select(*keys).distinct())
        matched_df = semi_join(
            stored_df.select(*keys, "_metadata.file_path"), changed_keys
        )
        affected_files = {
            _to_relative_path(uri)
            for (uri,) in matched_df.select("file_path").distinct().collect()
        }
        affected_dirs = {name.partition("/")[0] for name in affected_files} & set(
            version.paths
        )
        retained_paths = (
            set(version.paths) - affected_dirs | self._files(sorted(affected_dirs))
        ) - affected_files
        affected_df = self._read(version, sorted(affected_files))
        merged_df = self._resolve(
            semi_join(affected_df, changed_keys).unionByName(df), merge_sql
        )
        return sorted(retained_paths), anti_join(affected_df, changed_keys).unionByName(
            merged_df
        )

    def _resolve(self, df: DataFrame, merge_sql: str | None) -> DataFrame:
        return df.sparkSession.sql(merge_sql, rows=df) if merge_sql else df

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder and return its relative path, or its partition paths."""
        commit_dir = f"change=c{uuid.uuid4().hex}"
        folder = f"{self.path}/data/{commit_dir}"
        if not self._partition_by:
            (df.orderBy(*self._order) if self._order else df).write.parquet(folder)
            return [commit_dir]
        # Spark omits partition columns from data files, so partition by a copy to keep all columns.
        dated_df = df.withColumn(_DAY_PARTITION_COLUMN, F.col(self._partition_by))
        rebalanced_df = dated_df.hint(
            "rebalance", _DAY_PARTITION_COLUMN
        ).sortWithinPartitions(_DAY_PARTITION_COLUMN)
        rebalanced_df.write.parquet(folder, partitionBy=_DAY_PARTITION_COLUMN)
        return [
            f"{commit_dir}/{partition}"
            for partition in files.list_names(self.spark, folder)
        ]

    def _commit(
        self,
        base: _Version,
        df: DataFrame,
        paths: list[str],
        progress: Progress | None,
        merge_sql: str | None = None,
    ) -> None:
        progress = {**base.progress, **(progress or {})}
        version = _Version(
            base.number + 1, df.schema.jsonValue(), paths, progress, merge_sql
        )
        manifest = json.dumps(asdict(version))
        files.publish_text(self.spark, self._version_file(version.number), manifest)
        self._known = version

    def _current(self) -> _Version:
        """Return the latest version, listing manifests only if the cache is empty or stale."""
        cached_number = self._known.number
        if not cached_number or files.exists(
            self.spark, self._version_file(cached_number + 1)
        ):
            names = files.list_names(self.spark, f"{self.path}/versions")
            self._known = self._load(
                int(names[-1].removesuffix(".json")) if names else 0
            )
        return self._known

    def _load(self, number: int) -> _Version:
        if not number:
            return _Version()
        return _Version(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _existing(self) -> _Version:
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._known

    def _accepting(self, df: DataFrame) -> _Version:
        """Validate that ``df`` matches the table schema and return the latest version."""
        version = self._current()
        stored_schema = (
            StructType.fromJson(version.schema) if version.number else df.schema
        )
        if dict(df.dtypes) != {
            col.name: col.dataType.simpleString() for col in stored_schema
        }:
            raise ValueError(
                f"{self.path} holds {stored_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _locations(self, paths: Sequence[str]) -> list[str]:
        return [files.escape_glob(f"{self.path}/data/{path}") for path in paths]

    def _read(self, version: _Version, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not (self._partition_by and paths):
            return self.spark.read.schema(schema).parquet(*self._locations(paths))
        # Derive the date from the folder names to enable partition pruning.
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_DAY_PARTITION_COLUMN, "date")
        )
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *self._locations(paths)
        )
        dated_df = df.withColumn(self._partition_by, F.col(_DAY_PARTITION_COLUMN))
        return dated_df.select(*map(quoted, schema.names))

    def _files(self, paths: Sequence[str]) -> set[str]:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        uris = reader.load(self._locations(paths)).inputFiles() if paths else []
        return set(map(_to_relative_path, uris))


def _to_relative_path(uri: str) -> str:
    return unquote(uri).rpartition("/data/")[2]


def _parse_partition_day(path: str) -> date | None:
    """Parse a partition path's date. Return None for null or a year outside Python's range."""
    try:
        return date.fromisoformat(path.rpartition("=")[2])
    except ValueError:
        return None
