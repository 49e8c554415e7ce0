"""Fleet-wide tracking metrics, using sketches to approximate aggregates over very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from doorstep.functions.times import day_of, week_start
from doorstep.plans.tracking.phase_summary import PERCENTILES
from doorstep.plans.tracking.tracks import with_time_gaps
from doorstep.scratch import materialize_if_needed
from doorstep.sources.tables import read_table

# These give a rank error of 0.05% on quantiles and a standard error of 0.8% on distinct counts.
_QUANTILE_ACCURACY = 2000
_SKETCH_PRECISION_BITS = 14

_TRAILING_DAYS = (1, 7, 28)


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time between nodes for each activity, across all visits."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    estimates = percentile_approx("seconds", quantiles, _QUANTILE_ACCURACY)
    return (
        with_time_gaps(read_table(spark, data_dir, "visit_path_nodes"))
        .groupBy("activity_type")
        .agg(
            count("*").alias("gap_count"),
            *[
                estimates[index].alias(f"sec_p{p}")
                for index, p in enumerate(PERCENTILES)
            ],
        )
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts that sent nodes per day and over trailing 7- and 28-day windows.

    Nodes are read once into daily HyperLogLog sketches, which are merged for the trailing windows.
    """
    nodes = read_table(spark, data_dir, "visit_path_nodes")
    # Hash the id because HLL sketches ignore empty strings.
    account_hash = when(col("account_id").isNotNull(), xxhash64("account_id"))
    age = col("age")

    def estimate_accounts(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"accounts_{days}d")

    return (
        nodes.groupBy(day_of("inserted_at").alias("day"))
        .agg(
            count("*").alias("nodes"),
            hll_sketch_agg(account_hash, _SKETCH_PRECISION_BITS).alias("sketch"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(max(_TRAILING_DAYS) - 1))))
        .groupBy(date_add("day", age).alias("date"))
        .agg(
            F.sum(when(age == 0, col("nodes"))).alias("node_count"),
            *map(estimate_accounts, _TRAILING_DAYS),
        )
        .filter(col("node_count").isNotNull())
    )


def runaway_trackers(
    spark: SparkSession, data_dir: str, min_percent: int = 2
) -> DataFrame:
    """Find heavy hitters: visits that account for at least ``min_percent`` of a week's nodes.

    Partial aggregation before the shuffle makes exact counts as cheap as estimates.
    """
    visit_node_counts = materialize_if_needed(
        read_table(spark, data_dir, "visit_path_nodes")
        .groupBy(week_start("inserted_at").alias("week_date"), "visit_id")
        .agg(count("*").alias("estimated_nodes"))
    )
    weekly_totals = materialize_if_needed(
        visit_node_counts.groupBy("week_date").agg(
            F.sum("estimated_nodes").alias("week_nodes")
        )
    )
    return (
        visit_node_counts.join(weekly_totals, "week_date")
        .filter(col("estimated_nodes") * 100 >= col("week_nodes") * min_percent)
        .select("week_date", "visit_id", "week_nodes", "estimated_nodes")
    )
