import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from doorstep.llm.queries import shard_placement
from doorstep.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from doorstep.session import setting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    with_conflicting_columns,
)
from tests.support import read_rows, sample_dir

NUM_KEYS = 40_000
EAST = Branch(
    "east",
    (Branch("a", (Shard(0), Shard(1, 3))), Branch("b", (Shard(2, 2), Shard(3, 0)))),
)
WEST = Branch("west", (Branch("a", (Shard(4), Shard(5))), Shard(6, 2)))
TREE = Branch("root", (EAST, WEST))


def count_shard_moves(spark, old_tree, new_tree):
    shard_cols = [shard_for_key(col("id"), tree) for tree in (old_tree, new_tree)]
    counts_df = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .toDF("was", "is")
        .groupBy("was", "is")
        .count()
    )
    return {(src, dst): count for src, dst, count in counts_df.collect() if src != dst}


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        expected_slots
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(NUM_KEYS).groupBy(shard_for_key(col("id"), TREE)).count().collect()
    )
    weights = {0: 1, 1: 3, 2: 2, 4: 1, 5: 1, 6: 2}
    assert counts == pytest.approx(
        {shard: NUM_KEYS * weight / 10 for shard, weight in weights.items()}, rel=0.05
    )


def test_adding_region_moves_proportional_share_to_new_shard_only(spark):
    move_counts = count_shard_moves(spark, build_uniform_tree(8), build_uniform_tree(9))
    assert set(move_counts) == {(shard, 8) for shard in range(8)}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 9, rel=0.05)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    def build_expanded_tree(rack_weight, region_weight):
        rack = Branch("a", (Shard(4), Shard(5), Shard(7)), rack_weight)
        return replace(
            TREE, children=(EAST, Branch("west", (rack, Shard(6, 2)), region_weight))
        )

    region_moves = {(src, dst) for src in (0, 1, 2) for dst in (4, 5, 6, 7)}
    rack_moves = {(6, 4), (6, 5), (6, 7)}
    shard_moves = {(4, 7), (5, 7)}
    assert (
        set(count_shard_moves(spark, TREE, build_expanded_tree(None, None)))
        == region_moves | rack_moves | shard_moves
    )
    assert set(count_shard_moves(spark, TREE, build_expanded_tree(2, 4))) == shard_moves


def test_edge_case_slots_are_contiguous_and_independent_of_partitioning(
    spark, tmp_path
):
    rows = [(n, "x") for n in range(500)] + [(7, "x"), (-(2**63), "x" * 1_000_000)]
    rows += [(None, text) for text in EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, rows), "SHARD slot stretch carried_slot a.b"
    )
    sharded_df = assign_shards(docs, "doc_id", TREE, tie_breakers=["text"])
    actual_rows = sharded_df.collect()
    assert to_multiset((row.doc_id, row.text) for row in actual_rows) == to_multiset(
        rows
    )
    assert {(row.stretch, row.carried_slot) for row in actual_rows} == {
        ("clash", "clash")
    }
    assert len({(row.doc_id, row.shard) for row in actual_rows}) == len(dict(rows))
    assert_contiguous_slots(actual_rows)

    with setting(spark, "spark.sql.shuffle.partitions", 3):
        repartitioned_df = assign_shards(
            docs.repartition(5), "doc_id", TREE, tie_breakers=["text"]
        )
        write_shards(repartitioned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.to(sharded_df.schema.toNullable())) == to_multiset(
        actual_rows
    )


def test_report_covers_all_sample_documents(spark):
    actual_rows = shard_placement(spark, sample_dir("sf0.01")).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir("sf0.01"), "documents")
    }
    expected_rows = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in actual_rows) == to_multiset(expected_rows)
    assert {row.shard for row in actual_rows} == set(range(8))
    assert {row.grown_shard for row in actual_rows if row.grown_shard != row.shard} == {
        8
    }
    assert_contiguous_slots(actual_rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", TREE).isEmpty()


@pytest.mark.parametrize(
    "children", [(), (Shard(1), Shard(1)), (Shard(1, 2), Shard(2, -1))]
)
def test_rejects_invalid_trees(spark, children):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), Branch("root", children))
