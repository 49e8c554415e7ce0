from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull

from doorstep import files
from doorstep.scratch import (
    materialize,
    materialize_steps,
    new_scratch_path,
    short_lived_scratch,
)
from doorstep.session import setting
from doorstep.sinks.loads import upsert_latest
from doorstep.sinks.stored_table import StoredTable

SCHEMA = "key string, version int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "data" / "my table"))


def upsert(table, rows):
    upsert_latest(table, table.spark.createDataFrame(rows, SCHEMA), ["key"], "version")


def read_sorted_rows(table):
    return sorted(table.read().collect(), key=repr)


def test_table_is_created_on_first_write(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), {"mark": 1})
    table.append(spark.range(1))
    assert read_sorted_rows(table) == [(0,), (0,), (1,)]
    assert table.progress() == {"mark": 1}


def test_replace_supports_self_referencing_query(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("string(id + 5) as text"))
    assert read_sorted_rows(table) == [("5",), ("6",)]
    assert snapshot_df.count() == 2
    assert {Path(path).name for path in table.unused_files()} == {
        Path(path).name for path in snapshot_df.inputFiles()
    }


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).selectExpr("string(id) as id"))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1), {"mark": 1})
    failing_df = spark.range(100, numPartitions=4).filter(
        isnull(assert_true(col("id") < 99))
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, {"mark": 2})
    assert (read_sorted_rows(table), table.progress()) == ([(0,)], {"mark": 1})


def test_version_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"


@pytest.mark.parametrize("order", [[], ["version"]])
def test_upserts_are_idempotent_and_order_independent(
    spark, tmp_path, either_slicing, order
):
    batches = [
        [("a", 1, "old"), ("b", None, "only"), (None, 1, "x"), ("tie", 1, None)],
        [("a", 2, None), ("a", None, "undated"), (None, 2, "y"), ("tie", 1, "z")],
    ]
    for index, (first, second) in enumerate(permutations(batches)):
        table = StoredTable(spark, str(tmp_path / str(index)), order)
        for batch in (first, second, first):
            upsert(table, batch)
        expected = [
            ("a", 2, None),
            ("b", None, "only"),
            ("tie", 1, "z"),
            (None, 2, "y"),
        ]
        assert read_sorted_rows(table) == expected


def test_ordered_table_rewrites_only_files_with_changed_keys(table, tiny_slices):
    table = StoredTable(table.spark, table.path, order=["version"])
    upsert(table, [("settled", 1, "x")])
    unchanged_files = set(table.read().inputFiles())
    upsert(table, [("live", 1, "x"), ("beside", 1, "x")])
    replaced_files = set(table.read().inputFiles()) - unchanged_files
    upsert(table, [("live", 2, "y")])
    current_files = set(table.read().inputFiles())
    assert unchanged_files <= current_files and not replaced_files & current_files
    assert read_sorted_rows(table) == [
        ("beside", 1, "x"),
        ("live", 2, "y"),
        ("settled", 1, "x"),
    ]


def test_small_upserts_are_compacted_without_rewriting_backfill(spark, table):
    backfill_df = spark.range(100_000).selectExpr(
        "string(id) key", "0 version", "md5(string(id)) value"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        upsert_latest(table, backfill_df, ["key"], "version")
    backfill_files = set(table.read().inputFiles())
    for version in range(1, 11):
        upsert(
            table,
            [(str(key), version, "new") for key in range(version, 100_000, 1000)] * 2,
        )

    current_df = StoredTable(spark, table.path).read()
    assert len(backfill_files) == 8 and backfill_files < set(current_df.inputFiles())
    assert len(current_df.inputFiles()) <= len(backfill_files) + 4
    counts = dict(current_df.groupBy("version").count().collect())
    assert counts == {0: 99_000} | dict.fromkeys(range(1, 11), 100)


def test_date_partitioned_table_prunes_partitions(spark, table, capsys):
    table = StoredTable(spark, table.path, partition_by="day")
    days = [date(2022, 3, 1), date(2022, 3, 2), None]
    for batch in (1, 2):
        table.append(
            spark.createDataFrame([(day, batch) for day in days], "day date, batch int")
        )
    for day in days:
        pruned_df = table.read({day}.__contains__)
        assert len(pruned_df.inputFiles()) == 2 and set(pruned_df.collect()) == {
            (day, 1),
            (day, 2),
        }
    table.read().filter("day = '2022-03-02'").explain()
    assert "PartitionFilters: [isnotnull(stored_day" in capsys.readouterr().out


def test_published_table_is_readable_from_catalog_after_each_write(
    spark, table, schema
):
    def publish_and_read(table):
        table.publish(f"{schema}.values")
        return sorted(spark.newSession().table(f"{schema}.values").collect())

    upsert(table, [("a", 1, "x"), ("b", 1, "x")])
    assert publish_and_read(table) == [("a", 1, "x"), ("b", 1, "x")]
    upsert(table, [("a", 2, "y")])
    assert publish_and_read(table) == [("a", 2, "y"), ("b", 1, "x")]
    for df in (spark.range(1), spark.range(2), spark.sql("SELECT 'other' AS shape")):
        table.replace(df)
        assert publish_and_read(table) == df.collect()

    partitioned_table = StoredTable(spark, f"{table.path}-dated", partition_by="day")
    for row_count in (2, 1, 0):
        df = spark.range(row_count).selectExpr("date_from_unix_date(id) AS day", "id")
        partitioned_table.replace(df)
        assert publish_and_read(partitioned_table) == df.collect()


def test_publish_does_not_overwrite_managed_table(spark, table, schema):
    spark.range(3).write.saveAsTable(f"{schema}.theirs")
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError, match="managed"):
        table.publish(f"{schema}.theirs")
    assert spark.table(f"{schema}.theirs").count() == 3


def test_materialize_steps_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_steps():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.agg(F.sum("id"))

    assert materialize_steps(spark, run_steps).collect() == [(3,)]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        root.removeprefix("file:") in uri for uri in materialized_df.inputFiles()
    )


def test_short_lived_scratch_removes_only_its_own_folders(spark):
    def write_scratch_file():
        path = new_scratch_path(spark, "note")
        files.publish_text(spark, path, "")
        return path

    before = write_scratch_file()
    with short_lived_scratch():
        inside = write_scratch_file()
    after = write_scratch_file()
    assert [files.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]
