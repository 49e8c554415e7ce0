import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from doorstep.operators import slices
from doorstep.operators import timeline as scans
from doorstep.operators.slices import KeySlices
from doorstep.operators.timeline import Timeline
from doorstep.session import setting
from tests.support import assert_same_rows

SCHEMA = "key string, time int, id int, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            rng.choice([None, *range(20)]),
            row_id,
            rng.choice([None] * 9 + [rng.randrange(100)]),
        )
        for row_id in range(1200)
    ]


def scans_by_brute_force(rows):
    groups = defaultdict(list)
    for key, _, row_id, value in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])
    ):
        groups[key].append((row_id, value))

    def first_non_null(values):
        return next((value for value in values if value is not None), None)

    for group in groups.values():
        values = [value for _, value in group]
        non_null_values = [value for value in values if value is not None]
        for index, (row_id, _) in enumerate(group):
            yield row_id, {
                "number": index + 1,
                "total": sum(value or 0 for value in values[: index + 1]),
                "large": sum((value or 0) > 50 for value in values[: index + 1]),
                "previous": [None, *values][index],
                "following": [*values, None][index + 1],
                "last": first_non_null(reversed(values[: index + 1])),
                "last_before": first_non_null(reversed(values[:index])),
                "next": first_non_null(values[index:]),
                "next_after": first_non_null(values[index + 1 :]),
                "key_max": max(non_null_values, default=None),
                "key_sum": sum(non_null_values) if non_null_values else None,
            }


@pytest.mark.parametrize("rows_per_slice", [1, 7, 100, 100_000])
def test_scans_match_brute_force_for_any_slice_size(spark, rows, rows_per_slice):
    df = spark.createDataFrame(rows, SCHEMA)
    timeline = Timeline(df, ["key"], ["time", "id"], rows_per_slice)
    assert timeline.is_split == (rows_per_slice < 1000)
    scan_specs = {
        "number": scans.row_number(),
        "total": scans.running_sum("value"),
        "large": scans.running_count(col("value") > 50),
        "previous": scans.previous("value"),
        "following": scans.following("value"),
        "last": scans.last_known("value"),
        "last_before": scans.last_known("value", inclusive=False),
        "next": scans.next_known("value"),
        "next_after": scans.next_known("value", inclusive=False),
        "key_max": scans.key_max("value"),
        "key_sum": scans.key_sum("value"),
    }
    result = timeline.scan(df, **scan_specs).collect()
    assert len(result) == len(rows)
    actual = {row.id: {name: row[name] for name in scan_specs} for row in result}
    assert actual == dict(scans_by_brute_force(rows))


@pytest.mark.parametrize("rows_per_slice", [7, 100_000])
def test_distinct_deduplicates_heavily_repeated_rows(spark, rows, rows_per_slice):
    duplicated_df = spark.createDataFrame(rows + rows[:1] * 600 + rows[::9], SCHEMA)
    timeline = Timeline(duplicated_df, ["key"], ["time", "id"], rows_per_slice)
    deduped_df = timeline.distinct(duplicated_df).drop(timeline.column)
    assert_same_rows(deduped_df, spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sliced_joins_match_native_joins(spark, rows, how):
    df = spark.createDataFrame(rows, SCHEMA)
    dim_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)], ["key", "n"]
    )
    slicer = KeySlices(df, ["key"], ["time", "id"], 20)
    assert_same_rows(
        slicer.join(df, dim_df, how).drop(slicer.column), df.join(dim_df, "key", how)
    )


def make_skewed_rows(spark, size):
    """Return a DataFrame in which a third of the rows share the same key and time."""
    return spark.range(size).selectExpr(
        "if(id % 3 = 0, -1, id div 30) as key", "0 as time", "id"
    )


def test_hot_key_is_split_across_tasks_even_after_repartition_by_key(spark):
    df = make_skewed_rows(spark, 300_000)
    timeline = Timeline(df, ["key"], ["time", "id"], 2000)
    hot_df = timeline.scan(df.repartition("key"), number=scans.row_number()).filter(
        "key = -1"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        stats = (
            hot_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("number"))
            .collect()
        )
    assert max(max_row_number for _, _, max_row_number in stats) == 100_000
    assert max(row_count for _, row_count, _ in stats) < 30_000


def test_slice_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(slices, "MAX_SLICES", 20)
    df = make_skewed_rows(spark, 300_000)
    slicer = KeySlices(df, ["key"], ["time", "id"], 100)
    assert (
        5
        <= slicer.label(df)
        .filter(slicer.is_hot)
        .select(*slicer.groups)
        .distinct()
        .count()
        <= 20
    )
