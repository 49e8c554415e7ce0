"""Test physical plan properties that affect performance on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from doorstep.jobs import REPORTS
from doorstep.operators.intervals import interval_join
from doorstep.operators.joins import salted_join
from doorstep.plans.history.flow_events import HISTORY_SOURCES, visit_history
from doorstep.plans.history.point_in_time import with_vehicle
from doorstep.plans.history.states import visit_schedule_ranks, visit_state_timeline
from doorstep.plans.rules import EXTRACT_TIME
from doorstep.plans.tracking.tracks import track_steps
from doorstep.scratch import SLICE_ROWS_SETTING
from doorstep.session import setting
from doorstep.sources.tables import read_tables
from tests.support import sample_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 2000),
    ):
        yield explain


@pytest.mark.parametrize("job", REPORTS)
def test_no_cross_join_single_partition_forced_broadcast_or_scalar_udf(
    spark, plan_of, job
):
    plan = plan_of(job(spark, sample_dir("sf0.001")))
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|BroadcastExchange|EvalPython", plan
    )


@pytest.mark.parametrize(
    "job", [track_steps, visit_state_timeline, visit_schedule_ranks]
)
def test_timeline_scans_share_one_shuffle_and_sort(spark, plan_of, either_slicing, job):
    plan = plan_of(job(spark, sample_dir("sf0.001")))
    assert (plan.count("Exchange hashpartitioning"), plan.count("- Sort ")) == (1, 1)
    assert plan.count("from_json") <= 1


def test_history_filters_old_visits_before_parsing_payloads(spark, plan_of):
    sources = read_tables(spark, sample_dir("sf0.001"), *HISTORY_SOURCES)
    plan = plan_of(visit_history(*sources, run_time=EXTRACT_TIME))
    assert plan.rindex("concat([, data_after_change") < plan.index("LeftSemi")


def test_skewed_and_null_join_keys_are_distributed_across_partitions(spark, plan_of):
    ts_expr = "timestamp_ntz '2022-03-01' + id * interval 1 second AS inserted_at"
    skewed_df = spark.range(8000).selectExpr("id", "id div 7990 AS key", ts_expr)
    skewed_df = skewed_df.withColumn("helper_id", when(col("key") > 0, "someone"))
    (snapshots_df,) = read_tables(spark, sample_dir("sf0.001"), "helper_snapshots")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        for joined_df in (
            salted_join(skewed_df, spark.range(2).toDF("key"), "key", spread_by="id"),
            with_vehicle(skewed_df, snapshots_df, "helper_id", EXTRACT_TIME),
        ):
            sizes = [
                n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
            ]
            assert sum(sizes) == 8000 and len(sizes) == 8 and max(sizes) < 2000


@pytest.mark.parametrize("period_length", [4000, 1])
def test_interval_join_distributes_skewed_key_across_partitions(
    spark, plan_of, period_length
):
    def build_ts_expr(seconds, alias):
        return (
            f"timestamp_ntz '2022-03-01' + ({seconds}) * interval 1 second AS {alias}"
        )

    points_df = spark.range(8000).selectExpr(
        "id div 8000 AS key", build_ts_expr("id", "time")
    )
    intervals_df = spark.range(0, 8000, period_length).selectExpr(
        "id div 8000 AS key",
        build_ts_expr("id", "a"),
        build_ts_expr(f"id + {period_length}", "b"),
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, SLICE_ROWS_SETTING, 100),
    ):
        joined_df = interval_join(
            points_df,
            intervals_df,
            ["key"],
            "time",
            "a",
            "b",
            how="inner",
            end_inclusive=False,
        )
        sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 8000 and len(sizes) == 8 and max(sizes) < 2400
