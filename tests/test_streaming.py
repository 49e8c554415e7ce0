"""Test that streaming results match batch results despite out-of-order input and restarts."""

import os
import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from doorstep import files, scratch
from doorstep.session import setting
from doorstep.sinks.stored_table import StoredTable
from doorstep.sql_specs import load_sql_spec
from doorstep.streaming import events, nodes
from tests.support import assert_same_rows, read_rows, run_sql, write_rows

SOURCES = {
    events.keep_latest_taps: ["app_events"],
    events.keep_visit_states: ["visit_events"],
    events.keep_event_feed: ["visit_events", "contact_logs", "app_events"],
    events.keep_earned_bonuses: ["visit_events", "visit_records"],
    nodes.keep_track_metrics: ["visit_path_nodes"],
    nodes.keep_tracking_sessions: ["visit_path_nodes"],
}


def write_landing_files(landing_dir, table, rows, chunk_indices):
    """Write each selected third of the rows to a file whose mtime increases with its index."""
    for index in chunk_indices:
        path = landing_dir / table / f"{index}.parquet"
        write_rows(
            path, table, rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3]
        )
        os.utime(path, (1_000_000 + index,) * 2)


def fail_after_first_commit(monkeypatch, run):
    """Inject a failure after a table commit but before the stream checkpoints the batch."""
    original_publish = files.publish_text

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("stopped by the test")

    expect_failure = pytest.raises(StreamingQueryException, match="stopped by the test")
    with monkeypatch.context() as patch, expect_failure:
        patch.setattr(files, "publish_text", publish_and_fail)
        run()


@pytest.mark.parametrize("job", SOURCES)
@pytest.mark.usefixtures("either_slicing")
def test_matches_batch_after_late_data_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    run = partial(
        job, spark, str(tmp_path), str(tmp_path / "target"), files_per_batch=1
    )
    rows_by_table = {table: read_rows(awkward_dir, table) for table in SOURCES[job]}
    for table, rows in rows_by_table.items():
        random.Random(4).shuffle(rows)
        write_landing_files(tmp_path, table, rows, [0])
    run()
    for table, rows in rows_by_table.items():
        write_landing_files(tmp_path, table, rows, [1, 2])
    fail_after_first_commit(monkeypatch, run)
    assert_same_rows(run(), run_sql(load_sql_spec(job), awkward_dir))


@pytest.mark.parametrize("job", [events.keep_earned_bonuses, nodes.keep_track_metrics])
def test_stream_can_start_with_empty_sources(spark, awkward_dir, tmp_path, job):
    run = partial(job, spark, str(tmp_path), str(tmp_path / "target"))
    for table in SOURCES[job]:
        (tmp_path / table).mkdir()
    assert run().isEmpty()
    for table in SOURCES[job]:
        write_landing_files(tmp_path, table, read_rows(awkward_dir, table), [0, 1, 2])
    assert_same_rows(run(), run_sql(load_sql_spec(job), awkward_dir))


def count_windows(spark, folder):
    paths = str(folder), str(folder / "target"), str(folder / "off_time")
    return nodes.keep_track_windows(spark, *paths, files_per_batch=1)


@pytest.mark.parametrize("direction", [1, -1], ids=["in upload order", "in reverse"])
def test_every_node_is_counted_or_quarantined(
    spark, awkward_dir, tmp_path, monkeypatch, direction
):
    rows = sorted(
        read_rows(awkward_dir, "visit_path_nodes"), key=lambda node: node["updated_at"]
    )
    write_landing_files(tmp_path, "visit_path_nodes", rows[::direction], [0, 1, 2])
    fail_after_first_commit(monkeypatch, partial(count_windows, spark, tmp_path))
    windows_df = count_windows(spark, tmp_path)

    assert_same_rows(
        windows_df, run_sql(load_sql_spec(nodes.keep_track_windows), awkward_dir)
    )
    delays = {node["id"]: node["updated_at"] - node["inserted_at"] for node in rows}
    bad_ids = [
        n
        for n, delay in delays.items()
        if not timedelta(0) <= delay <= timedelta(hours=2)
    ]
    quarantined = spark.read.parquet(str(tmp_path / "off_time")).collect()
    assert sorted(row.id for row in quarantined) == sorted(bad_ids)


def test_node_batch_skips_unrelated_date_partitions(spark, tmp_path):
    rows = [
        {"id": n, "visit_id": "v", "inserted_at": datetime(2022, 3, 1 + n)}
        for n in range(3)
    ]
    run = partial(
        nodes.keep_track_metrics, spark, str(tmp_path), str(tmp_path / "target")
    )
    write_landing_files(tmp_path, "visit_path_nodes", rows, [0, 1])
    run()
    paths = list((tmp_path / "target" / "nodes").rglob("*.parquet"))
    for path in paths:
        path.write_bytes(b"spoiled by the test, so that reading it would fail")
    write_landing_files(tmp_path, "visit_path_nodes", rows, [2])
    assert paths and run().select(
        "nodes_count", "max_seconds_between_nodes"
    ).first() == (3, 86400)


def fix(node_id, visit_id):
    inserted_at = datetime(2022, 3, 1) + timedelta(seconds=node_id)
    return {"id": node_id, "visit_id": visit_id, "inserted_at": inserted_at}


def test_node_batch_materializes_visit_counts_instead_of_raw_rows(
    spark, tmp_path, monkeypatch
):
    original_store, row_counts = scratch._store, []

    def store_and_count(*args):
        materialized_df = original_store(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    write_landing_files(
        tmp_path,
        "visit_path_nodes",
        [fix(n, f"v{n // 50}") for n in range(3000)],
        [0, 1, 2],
    )
    with setting(spark, scratch.SLICE_ROWS_SETTING, 100):
        metrics_df = nodes.keep_track_metrics(
            spark, str(tmp_path), str(tmp_path / "target")
        )
    assert row_counts[0] == max(row_counts) == 60
    assert [row.nodes_count for row in metrics_df.collect()] == [50] * 60


def test_only_affected_visits_are_recomputed_even_after_restart(
    spark, tmp_path, monkeypatch
):
    rows = [fix(0, "a"), fix(1, "b"), fix(2, "a")]
    target = str(tmp_path / "the target")
    run = partial(nodes.keep_track_metrics, spark, str(tmp_path), target)
    write_landing_files(tmp_path, "visit_path_nodes", rows, [0, 1])
    run()
    write_landing_files(tmp_path, "visit_path_nodes", rows, [2])
    fail_after_first_commit(monkeypatch, run)
    run()
    metrics_df = (
        StoredTable(spark, target).read().select("visit_id", "nodes_count", "batch")
    )
    assert sorted(metrics_df.collect()) == [("a", 2, 1), ("b", 1, 0)]


@pytest.mark.usefixtures("either_slicing")
def test_track_metrics_count_duplicates_and_skip_null_visit_or_timestamp(
    spark, tmp_path
):
    rows = [fix(n, visit_id) for n in range(30) for visit_id in ("v", "v", None)]
    rows += [{"id": 99, "visit_id": "v"}]
    write_landing_files(tmp_path, "visit_path_nodes", rows, [0, 1, 2])
    write_rows(tmp_path / "visit_path_nodes" / "empty.parquet", "visit_path_nodes", [])
    metrics_df = nodes.keep_track_metrics(
        spark, str(tmp_path), str(tmp_path / "target"), 3
    )
    first_time = rows[0]["inserted_at"]
    last_time = rows[-2]["inserted_at"]
    assert metrics_df.collect() == [("v", 60, first_time, last_time, 1.0, None, False)]


def test_late_node_merges_two_sessions(spark, tmp_path):
    times = [
        datetime(2022, 3, 1, 9),
        datetime(2022, 3, 1, 10),
        datetime(2022, 3, 1, 9, 30),
    ]
    rows = [
        {"id": n, "account_id": "a", "inserted_at": time}
        for n, time in enumerate(times)
    ]
    run = partial(
        nodes.keep_tracking_sessions, spark, str(tmp_path), str(tmp_path / "target")
    )
    write_landing_files(tmp_path, "visit_path_nodes", rows, [0, 1])
    assert run().count() == 2
    write_landing_files(tmp_path, "visit_path_nodes", rows, [2])
    assert run().collect() == [("a", times[0], times[1], 3, 0)]
