"""Hitting probabilities for Markov chains defined by transition counts."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from doorstep.scratch import materialize, materialize_steps, release


def reach_probabilities(transitions: DataFrame, target: str) -> DataFrame:
    """Return the ``probability`` of ever reaching ``target`` for each ``state`` with a path to it.

    ``transitions`` has one row per ``state`` and ``next_state``, with its ``count``.

    Uses state elimination: each transition into a state is replaced by that state's outgoing
    transitions, until all transitions lead directly to an absorbing state. There is no truncation
    or subtraction, so the result is exact up to rounding, however slowly the chain converges
    (Grassmann, Taksar and Heyman, 1985). Each iteration eliminates many states at once, starting
    with those that have the fewest transitions.
    """
    return materialize_steps(
        transitions.sparkSession, lambda: _eliminate_states(transitions, target)
    )


def _eliminate_states(transitions: DataFrame, target: str) -> DataFrame:
    weighted = transitions.withColumn("weight", col("count").cast("double"))
    edges = _merge_transitions(weighted.filter(col("state") != target))
    for seed in count():
        outgoing = materialize(_select_transitions_to_eliminate(edges, seed))
        if outgoing.isEmpty():
            break
        rerouted = edges.join(outgoing, "next_state", "left").select(
            "state",
            coalesce("exit", "next_state").alias("next_state"),
            (col("weight") * coalesce("chance", lit(1))).alias("weight"),
        )
        edges, previous_edges = _merge_transitions(rerouted), edges
        release(previous_edges, outgoing)

    target_weight = F.sum(when(col("next_state") == target, col("weight")))
    probabilities = (
        edges.groupBy("state")
        .agg((target_weight / F.sum("weight")).alias("probability"))
        .dropna()
    )
    return probabilities.union(
        edges.sparkSession.range(1).select(lit(target), lit(1.0))
    )


def _merge_transitions(edges: DataFrame) -> DataFrame:
    # Self-loops delay absorption but do not affect hitting probabilities.
    outgoing = edges.filter(col("state") != col("next_state"))
    return materialize(
        outgoing.groupBy("state", "next_state").agg(F.sum("weight").alias("weight"))
    )


def _select_transitions_to_eliminate(edges: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing transitions of an independent set of intermediate states."""
    endpoints = edges.select("state", "weight").union(
        edges.select("next_state", lit(None))
    )
    n_new_edges = F.count("weight") * count_if(isnull("weight"))
    cost = struct(n_new_edges.alias("new_moves"), xxhash64(lit(seed), "state"), "state")
    candidates = (
        endpoints.groupBy("state")
        .agg(cost.alias("cost"), F.sum("weight").alias("total"))
        .filter(col("cost.new_moves") > 0)
    )
    outgoing = edges.join(candidates, "state")
    adjacent_pairs = outgoing.join(
        candidates.toDF("next_state", "next_cost", "next_total"), "next_state"
    )
    higher_cost_states = adjacent_pairs.select(
        greatest("cost", "next_cost")["state"].alias("state")
    )
    return outgoing.join(higher_cost_states, "state", "left_anti").select(
        col("state").alias("next_state"),
        col("next_state").alias("exit"),
        (col("weight") / col("total")).alias("chance"),
    )
