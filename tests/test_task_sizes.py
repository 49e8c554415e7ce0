"""Test that sorting a larger node table uses more tasks while task size stays bounded."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from doorstep.operators.timeline import CountedTimeline
from doorstep.plans.rules import filter_completed_in_person
from doorstep.plans.tracking.milestones import node_phases
from doorstep.plans.tracking.tracks import build_tracks
from doorstep.session import setting
from doorstep.sources.tables import read_tables
from doorstep.sql_specs import load_sql_spec
from tests.support import assert_same_rows, run_sql, write_tables

NODES, TASK_ROWS = 12_000, 200
MORNING = datetime(2022, 3, 1, 8)


@pytest.fixture(
    scope="module", params=[0, 3000], ids=["short tracks", "a stuck tracker"]
)
def data_dir(request, tmp_path_factory):
    """Write synthetic ten-node tracks, optionally with one skewed track of thousands of nodes."""
    nodes = [
        {
            "id": node_id,
            "visit_id": "stuck" if node_id < request.param else f"v{node_id // 10}",
            "inserted_at": MORNING + timedelta(seconds=10 * node_id + node_id % 7),
            "lon": node_id / 1e4,
            "lat": 26.0,
            "type": {2: "commute", 4: "start", 7: "complete"}.get(node_id % 10),
        }
        for node_id in range(NODES)
    ]
    visits = [
        {"id": visit_id, "state": "completed", "is_virtual": False}
        for visit_id in {node["visit_id"] for node in nodes}
    ]
    return write_tables(
        tmp_path_factory.mktemp("tracks"), visits=visits, visit_path_nodes=nodes
    )


@pytest.fixture(autouse=True)
def tiny_tasks(spark):
    with (
        setting(spark, "spark.doorstep.sliceRows", TASK_ROWS // 2),
        setting(spark, "spark.doorstep.taskRows", TASK_ROWS),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def assert_task_sizes_bounded(df):
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == NODES
    assert max(partition_sizes.values()) <= 4 * TASK_ROWS


def test_node_visit_join_has_bounded_task_sizes(spark, data_dir):
    visits, nodes = read_tables(spark, data_dir, "visits", "visit_path_nodes")
    assert_task_sizes_bounded(
        build_tracks(nodes).join(nodes, filter_completed_in_person(visits), "left_semi")
    )


def test_counted_timeline_has_bounded_task_sizes(spark, data_dir):
    (nodes,) = read_tables(spark, data_dir, "visit_path_nodes")
    counts_df = nodes.groupBy("visit_id").count()
    timeline = CountedTimeline(nodes, ["visit_id"], ["inserted_at", "id"], counts_df)
    assert_task_sizes_bounded(timeline.spread(nodes))


def test_node_phases_has_bounded_task_sizes(spark, data_dir):
    phases_df = node_phases(spark, data_dir)
    assert_task_sizes_bounded(phases_df)
    assert_same_rows(phases_df, run_sql(load_sql_spec(node_phases), data_dir))


def test_node_phases_shuffles_and_sorts_nodes_once(spark, data_dir, capsys):
    node_phases(spark, data_dir).explain()
    parent_plan, first_scan, *_ = capsys.readouterr().out.split("FileScan")
    assert "type#" in first_scan.splitlines()[0]
    assert (
        parent_plan.count("Exchange hashpartitioning"),
        parent_plan.count("- Sort "),
    ) == (1, 1)
