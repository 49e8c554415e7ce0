"""Assign rows to shards by descending a weighted tree of regions, racks and shards.

At each level, every child derives an exponential variate from a hash of the row key and its own
name, using its weight as the rate. The child with the smallest value is selected (CRUSH straw
buckets: Weil, Brandt, Miller and Maltzahn, 2006). Selection probability is proportional to weight,
and a child's value is independent of its siblings. A row therefore changes shard only by entering
a subtree whose weight increased or leaving one whose weight decreased.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from doorstep.functions import constant, quoted
from doorstep.llm.frames import with_prefix_sums
from doorstep.session import get_shuffle_partitions


@dataclass(frozen=True)
class Shard:
    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        return f"shard-{self.number}"


@dataclass(frozen=True)
class Branch:
    """A region or rack whose weight is the sum of its children's weights, unless pinned.

    Pinning a new shard's ancestors means the only rows that move are those it takes from its rack.
    """

    name: str
    children: tuple[Branch | Shard, ...]
    pinned_weight: float | None = None

    @property
    def weight(self) -> float:
        total = sum(child.weight for child in self.children)
        return self.pinned_weight if total and self.pinned_weight is not None else total


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> Branch:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    A shard added in a new region takes a proportional share of rows, and no other rows move. One
    added to an existing region raises its weight, which also moves rows to its other shards.
    """
    level: Sequence[Branch | Shard] = [Shard(number) for number in range(n_shards)]
    for kind, fanout in (("rack", shards_per_rack), ("region", racks_per_region)):
        starts = range(0, len(level), fanout)
        level = [
            Branch(f"{kind}-{i // fanout}", tuple(level[i : i + fanout]))
            for i in starts
        ]
    return Branch("root", tuple(level))


def shard_for_key(key: Column, tree: Branch, seed: int = 0) -> Column:
    """Return the shard number for a key. Null keys are assigned like any other value."""
    if not tree.weight > 0:
        raise ValueError("the tree needs a shard of positive weight")
    nodes: list[dict] = []
    depth = _flatten_tree(tree, nodes)
    schema = "array<struct<shard int, children array<struct<name string, weight double, at int>>>>"
    node_lookup = constant(nodes, schema)

    def descend(node_index: Column, level: Column) -> Column:
        def score_child(child: Column) -> Column:
            bits = shiftrightunsigned(
                xxhash64(lit(seed), key, level, child["name"]), 12
            )
            score = -log((bits + 0.5) / 2.0**52) / child["weight"]
            return struct(score.alias("wait"), child["at"].alias("at"))

        return coalesce(
            array_min(transform(node_lookup[node_index]["children"], score_child))[
                "at"
            ],
            node_index,
        )

    return node_lookup[aggregate(sequence(lit(1), lit(depth)), lit(0), descend)][
        "shard"
    ]


def assign_shards(
    df: DataFrame,
    key: str,
    tree: Branch,
    seed: int = 0,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, giving a pseudorandom order that is reproducible on any
    cluster. They are numbered in parallel over hash ranges, so no task processes a whole shard.

    Rows with equal or null keys share a shard and take adjacent slots, ordered by
    ``tie_breakers``. Existing ``shard`` and ``slot`` columns are replaced, and other columns pass
    through unchanged. Empty input returns no rows.
    """
    key_col = col(quoted(key))
    key_hash = xxhash64(lit(seed), lit("slot"), key_col)
    hash_bucket = shiftright(
        key_hash, 62 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    sharded_df = df.withColumn("shard", shard_for_key(key_col, tree, seed))
    sort_cols = [key_hash, key_col, *[col(quoted(name)) for name in tie_breakers]]
    numbered_df = with_prefix_sums(
        sharded_df, ["shard"], hash_bucket, sort_cols, slot=lit(1)
    )
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(*passthrough_cols, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Each file holds a sorted range of slots."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _flatten_tree(node: Branch | Shard, nodes: list[dict]) -> int:
    """Append a subtree to ``nodes``, referencing children by index, and return its depth."""
    if isinstance(node, Shard):
        nodes.append({"shard": node.number, "children": []})
        return 0
    if len({child.name for child in node.children}) < len(node.children):
        raise ValueError(f"two children of {node.name} have the same name")
    if any(child.weight < 0 for child in node.children):
        raise ValueError(f"a child of {node.name} has a negative weight")
    children: list[dict] = []
    nodes.append({"children": children})
    depth = 0
    for child in node.children:
        if child.weight:
            children.append(
                {"name": child.name, "weight": child.weight, "at": len(nodes)}
            )
            depth = max(depth, _flatten_tree(child, nodes))
    return depth + 1
