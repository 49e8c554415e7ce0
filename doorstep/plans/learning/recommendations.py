"""Recommend helpers to members based on visit history.

Helpers tend to work in small communities ("circles") that share members. Circles are detected by
label propagation, and each member is recommended the helpers who serve the most members of their
circle. Every step is linear in the number of member-helper pairs: there is no self-join of an
agency's members and no cross join of members with helpers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from doorstep.functions.times import timestamp
from doorstep.operators.joins import salted_join
from doorstep.operators.timeline import Timeline, row_number
from doorstep.plans.learning.fitting import TRAINING_CUTOFF
from doorstep.plans.members.connections import PAIR_KEYS
from doorstep.plans.rules import is_completed
from doorstep.scratch import materialize, materialize_if_needed
from doorstep.sources.tables import read_table

_PROPAGATION_STEPS = 2
# Vote weights are scaled to integers so that their sums do not depend on summation order.
_FULL_VOTE_WEIGHT = 1000


def _propagate_circle_labels(
    pairs: DataFrame, circles: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Assign each ``dst_col`` node the circle with the highest total vote among its neighbors."""
    return materialize_if_needed(
        pairs.join(circles, src_col)
        .groupBy(dst_col, "circle")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(dst_col)
        .agg(F.max(struct("votes", "circle")).circle.alias("circle"))
    )


def _assign_member_circles(pairs: DataFrame, helpers: DataFrame) -> DataFrame:
    circles = helpers.select("helper_id", xxhash64("helper_id").alias("circle"))
    for _ in range(_PROPAGATION_STEPS - 1):
        circles = _propagate_circle_labels(
            pairs,
            _propagate_circle_labels(pairs, circles, "helper_id", "member_id"),
            *PAIR_KEYS,
        )
    return materialize(
        _propagate_circle_labels(pairs, circles, "helper_id", "member_id")
    )


def _rank_helpers(
    pairs: DataFrame, helpers: DataFrame, circles: DataFrame
) -> DataFrame:
    """Rank helpers by score within each circle, and globally under a null circle.

    The score is the number of the circle's members served, plus a tiebreaker below 1 based on
    ``reach`` (total members served).
    """
    circle_counts = (
        pairs.join(circles, "member_id").groupBy("circle", "helper_id", "reach").count()
    )
    score = zeroifnull("count") + col("reach") / (col("reach") + 1)
    scores = materialize_if_needed(
        circle_counts.unionByName(helpers, allowMissingColumns=True).select(
            "circle", "helper_id", score.alias("score"), (-score).alias("shortfall")
        )
    )
    return Timeline(scores, ["circle"], ["shortfall", "helper_id"]).scan(
        scores, place=row_number()
    )


def helper_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    suggestions: int = 5,
) -> DataFrame:
    """Return the top-scoring helpers for each member, excluding helpers they have already met."""
    visits = read_table(spark, data_dir, "visits")
    interactions = visits.filter(
        is_completed() & (col("completed_at") < timestamp(cutoff))
    )
    interactions = materialize_if_needed(
        interactions.select(*PAIR_KEYS).dropna().distinct()
    )
    helpers = materialize_if_needed(
        interactions.groupBy("helper_id").agg(count("*").alias("reach"))
    )
    # Down-weight helpers with one member (no links between members) or very many (weak signal).
    vote_weight = ceil(_FULL_VOTE_WEIGHT * log("reach") / col("reach")) + 1
    pairs = materialize(
        interactions.join(helpers, "helper_id").withColumn("vote", vote_weight)
    )
    circles = _assign_member_circles(pairs, helpers)
    join_key = struct("circle", "place").alias("entry")

    # Only the top (suggestions + helpers already met) of the circle and global rankings are needed.
    candidate_ranks = (
        pairs.groupBy("member_id")
        .count()
        .join(circles, "member_id")
        .withColumn("circle", explode(array("circle", lit(None))))
        .withColumn("place", explode(sequence(lit(1), col("count") + suggestions)))
        .select("member_id", join_key)
    )
    rankings = _rank_helpers(pairs, helpers, circles).select(
        join_key, "helper_id", "score"
    )
    rank_window = Window.partitionBy("member_id").orderBy(desc("score"), "helper_id")
    return (
        salted_join(candidate_ranks, rankings, "entry", spread_by="member_id")
        .join(pairs.select(*PAIR_KEYS), PAIR_KEYS, "left_anti")
        .groupBy(*PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(col("suggestion_rank") <= suggestions)
        .select("member_id", "suggestion_rank", "helper_id", "score")
    )
