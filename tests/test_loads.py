from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doorstep.plans.history.refresh import refresh_timeline
from doorstep.plans.tracking.loads import (
    load_activity_report,
    load_tracking_report,
    load_visit_nodes,
)
from doorstep.plans.warehouse.snapshots import helper_snapshot_merge
from doorstep.sinks.loads import DayRange
from doorstep.sinks.stored_table import StoredTable
from tests.support import assert_same_rows, write_tables


def march_noon(day):
    return datetime(2022, 3, day, 12)


def visit(visit_id, day, state="completed"):
    timestamps = dict.fromkeys(
        ["scheduled_for", "inserted_at", "updated_at"], march_noon(day)
    )
    return {"id": visit_id, "state": state, "is_virtual": False, **timestamps}


def make_row(number, visit_id, day, **overrides):
    timestamps = dict.fromkeys(["inserted_at", "updated_at"], march_noon(day))
    return {"id": number, "visit_id": visit_id, **timestamps, **overrides}


@pytest.mark.parametrize(("start", "end"), [(-1, 2), (2, 2), (3, 1), (0, 0)])
def test_invalid_day_ranges_are_rejected(start, end):
    with pytest.raises(ValueError, match="day offsets"):
        DayRange(start, end)


def test_day_ranges_count_back_from_run_date():
    today = date(2022, 3, 2)
    assert DayRange(1, 3).dates(today) == (date(2022, 2, 28), date(2022, 3, 1))
    assert DayRange.since(today, today) == DayRange.last(1) == DayRange(0, 1)
    with pytest.raises(ValueError, match="day offsets"):
        DayRange.since(date(2022, 3, 3), today)


def test_tracking_load_keeps_latest_run_per_visit_in_sorted_order(spark, tmp_path):
    target = str(tmp_path / "target")
    visits = [visit("b", 10), visit("a", 10), visit("c", 9), visit("future", 12)]
    before_dir = write_tables(tmp_path / "before", visits=[*visits, visit("moved", 9)])
    after_dir = write_tables(tmp_path / "after", visits=[*visits, visit("moved", 11)])
    load_tracking_report(spark, after_dir, target, march_noon(11))
    stored_df = load_tracking_report(
        spark, before_dir, target, march_noon(10), DayRange(0, 2)
    )

    assert len(stored_df.columns) == 94 and all(
        name.isupper() for name in stored_df.columns
    )
    paths = sorted(uri.removeprefix("file://") for uri in stored_df.inputFiles())
    rows = [row for path in paths for row in pq.read_table(path).to_pylist()]
    actual = [
        (row["VISIT_ID"], row["UPDATED_AT"].day, row["NODES_COUNT"]) for row in rows
    ]
    assert actual == [("moved", 11, 0), ("a", 10, 0), ("b", 10, 0), ("c", 10, 0)]


def test_overlapping_activity_loads_deduplicate_and_mask_licences(
    spark, awkward_dir, tmp_path
):
    target = str(tmp_path)
    first_df = load_activity_report(
        spark, awkward_dir, target, march_noon(20), DayRange(0, 30)
    )
    second_df = load_activity_report(
        spark, awkward_dir, target, march_noon(21), DayRange(5, 12)
    )
    assert_same_rows(second_df.drop("UPDATED_AT"), first_df.drop("UPDATED_AT"))
    assert {row.UPDATED_AT for row in second_df.collect()} == {
        march_noon(20),
        march_noon(21),
    }
    tables = [pq.read_table(path) for path in tmp_path.rglob("*.parquet")]
    licences = [table["DL_NUMBER"].to_pylist() for table in tables]
    assert set().union(*licences) == {"Has DL", None}


def test_backfill_overwrites_only_partitions_in_range_even_if_now_empty(
    spark, tmp_path
):
    target = str(tmp_path / "target")
    today = date(2022, 3, 10)
    nodes = [
        make_row(1, "old", 1),
        make_row(2, "recent", 1),
        make_row(3, "withdrawn", 1),
    ]
    visits = [visit("old", 5), visit("recent", 9), visit("withdrawn", 10)]
    before_dir = write_tables(
        tmp_path / "before", visits=visits, visit_path_nodes=nodes
    )
    load_visit_nodes(spark, before_dir, target, today, date(2022, 3, 1))

    nodes += [make_row(4, "old", 1), make_row(5, "recent", 1)]
    after_dir = write_tables(
        tmp_path / "after", visits=visits[:2], visit_path_nodes=nodes
    )
    stored_df = load_visit_nodes(spark, after_dir, target, today, 2)
    actual = sorted((row.id, row.scheduled_date.day) for row in stored_df.collect())
    assert actual == [(1, 5), (2, 9), (5, 9)]
    partitions = {
        Path(uri).parent.name.partition("=")[2] for uri in stored_df.inputFiles()
    }
    assert partitions == {"2022-03-05", "2022-03-09"}


def test_late_arriving_event_rebuilds_only_affected_visit(spark, tmp_path):
    def make_event(event_id, visit_id, day, state, **overrides):
        return make_row(
            event_id,
            visit_id,
            day,
            data_after_change=f'{{"state":"{state}"}}',
            **overrides,
        )

    target = str(tmp_path / "target")
    events = [make_event("1", "a", 1, "pending"), make_event("3", "a", 3, "done")]
    first_dir = write_tables(
        tmp_path / "first", visit_events=[*events, make_event("9", "quiet", 1, "kept")]
    )
    refresh_timeline(spark, first_dir, target)

    events += [
        make_event("2", "a", 2, "accepted", updated_at=march_noon(8)),
        make_event("9", "quiet", 1, "unseen"),
    ]
    second_dir = write_tables(tmp_path / "second", visit_events=events)
    refresh_timeline(spark, second_dir, target)
    refresh_timeline(spark, second_dir, target, until=march_noon(2))
    assert sorted(refresh_timeline(spark, second_dir, target).collect()) == [
        ("1", "a", 1, None, "pending", march_noon(2)),
        ("2", "a", 2, "pending", "accepted", march_noon(3)),
        ("3", "a", 3, "accepted", "done", None),
        ("9", "quiet", 1, None, "kept", None),
    ]
    assert StoredTable(spark, target).progress() == {
        "read_until": "2022-03-08T12:00:00.000001"
    }


def test_snapshot_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = helper_snapshot_merge(spark, awkward_dir, str(tmp_path))
    second_df = helper_snapshot_merge(
        spark, awkward_dir, str(tmp_path), datetime(2022, 6, 1)
    )
    assert_same_rows(second_df, first_df)
