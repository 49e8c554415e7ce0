"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from doorstep.scratch import materialize, materialize_steps, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``.

    The label is an arbitrary node of the component. Nodes with only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash until no edges remain. Each iteration removes a constant
    fraction of the nodes, regardless of graph diameter. Iterations use only aggregations and
    many-to-one joins, so high-degree nodes need no special handling.
    """
    return materialize_steps(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_label_by_min_neighbour(edges, seed=len(mappings))))
        contracted = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        edges, previous_edges = materialize(_normalize_edges(contracted)), edges
        release(previous_edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("least"))
        .groupBy("node")
        .agg(F.min("least")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = df.join(label_lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
