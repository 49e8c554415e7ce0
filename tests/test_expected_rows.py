"""Test the main data models on small synthetic inputs against hand-computed results."""

import json
from datetime import date, datetime

from doorstep.plans.history.changes import event_payload_fields
from doorstep.plans.history.flows import event_actors, helper_flow_owners
from doorstep.plans.members.connections import pair_connection_metrics
from doorstep.plans.members.status import member_status_daily
from doorstep.plans.tickets.fields import tickets_wide
from doorstep.plans.tracking.load_audit import load_window_audit
from doorstep.plans.warehouse.audit import source_quality_audit
from tests.support import write_tables


def april_datetime(day, hour=0, minute=0, **kwargs):
    return datetime(2022, 4, day, hour, minute, **kwargs)


def done(visit_id, **overrides):
    return {"id": visit_id, "state": "completed", "is_virtual": False} | overrides


def test_flows_track_owners_acceptances_and_external_reschedules(
    spark, tmp_path, either_slicing
):
    history = [
        # Input: action, account, after payload, before payload.
        # Expected: (rank, owner, partner flag, event's helper).
        ("inserted", None, {"state": "pending"}, {}, (0, None, None, None)),
        ("rescheduled", "admin", {}, {}, (0, None, None, None)),
        ("rescheduled", "bot", {}, {}, (0, None, None, None)),
        ("rescheduled", None, {}, {}, (1, "ann", False, None)),
        (
            "accepted",
            None,
            {"state": "accepted", "helper_id": "ann"},
            {},
            (1, "ann", False, "ann"),
        ),
        ("flagged", None, {"helper_id": "bo"}, {}, (1, "ann", False, "ann")),
        ("rescheduled", None, {}, {}, (1, "ann", False, "ann")),
        (
            "updated",
            None,
            {"state": "pending"},
            {"helper_id": "cy"},
            (1, "ann", False, "cy"),
        ),
        ("rescheduled", "ann's", {}, {}, (1, "ann", False, "cy")),
        ("visit_reschedule_ivr", "member", {}, {}, (2, "ann", False, None)),
        ("accepted", None, {"state": "accepted"}, {}, (2, "ann", False, None)),
        ("updated", None, {"visit_partner_id": "firm"}, {}, (2, "ann", False, None)),
        (
            "partner_handoff",
            None,
            {"visit_partner_id": "firm"},
            {},
            (3, None, True, None),
        ),
        ("updated", None, {}, {"helper_id": "ann"}, (3, None, True, None)),
        ("partner_handoff", None, {"helper_id": "bo"}, {}, (4, "bo", False, None)),
    ]
    events = [
        {
            "id": f"{n:02}",
            "visit_id": "v",
            "inserted_at": april_datetime(1, n // 2),
            "action": action,
        }
        | {"account_id": account}
        | {
            "data_after_change": json.dumps(after),
            "data_before_change": json.dumps(before),
        }
        for n, (action, account, after, before, _) in enumerate(history)
    ]
    accounts = [
        {"id": "admin", "permissions": '{"admin":true}'},
        {"id": "ann's", "helper_id": "ann"},
    ]
    lookups = [{"id": "bot", "kind": "bot"}]
    data_dir = write_tables(
        tmp_path, visit_events=events[::-1] * 2, accounts=accounts, lookups=lookups
    )
    actual = [row[2:] for row in sorted(helper_flow_owners(spark, data_dir).collect())]
    assert actual == [expected for *_, expected in history]


def test_payload_with_trailing_content_is_treated_as_empty(spark, tmp_path):
    # Deliberately malformed JSON: a valid object followed by trailing content.
    event = {
        "id": "e",
        "visit_id": "v",
        "account_id": "a",
        "inserted_at": april_datetime(1),
    }
    event |= {
        "updated_at": april_datetime(1),
        "data_after_change": '{"state":"cancelled"},"x":1',
    }
    account = {"id": "a", "permissions": '{"admin":true},"x":1'}
    data_dir = write_tables(
        tmp_path, visits=[done("v")], visit_events=[event], accounts=[account]
    )
    assert event_payload_fields(spark, data_dir).first().state_after is None
    assert event_actors(spark, data_dir).first().actor == "other"
    failed_checks = (
        source_quality_audit(spark, data_dir).filter("failed_rows > 0").collect()
    )
    assert ("visit_events", "bad_value") in [row[:2] for row in failed_checks]


def test_daily_status_is_forward_filled_between_changes(spark, tmp_path):
    changes = [
        (april_datetime(26, 9), "lead", "active_trial"),
        (april_datetime(28, 9), "Active", "inactive"),
        (april_datetime(28, 10), "inactive", "ineligible"),
        (april_datetime(28, 11), "Active", "inactive"),
        (april_datetime(30, 23), "ineligible", None),
    ]
    log = [
        {
            "id": n,
            "member_id": "m",
            "inserted_at": ts,
            "old_status": old,
            "new_status": new,
        }
        for n, (ts, old, new) in enumerate(changes)
    ]
    log += [
        {
            "id": 9,
            "member_id": "unknown",
            "inserted_at": april_datetime(30),
            "new_status": "inactive ",
        }
    ]
    member = {
        "id": "m",
        "state": "FL",
        "county_state": "Lee, FL",
        "organization_name": "Care",
    }
    data_dir = write_tables(tmp_path, member_status_log=log, members=[member])
    *rows, unmatched = sorted(member_status_daily(spark, data_dir).collect())

    apr26, apr28, apr30, max_date = *(date(2022, 4, day) for day in (26, 28, 30)), date(
        9999, 1, 1
    )
    ineligible = "ineligible"
    assert [(row.date.day, *row[2:10]) for row in rows] == [
        (26, "other", "active", 1, "other -> active", apr26, apr28, "other", "active"),
        (27, "active", "active", 0, "active", apr26, apr28, "other", "active"),
        (
            28,
            "active",
            ineligible,
            1,
            "active -> ineligible",
            apr28,
            apr30,
            "other",
            ineligible,
        ),
        (29, ineligible, ineligible, 0, ineligible, apr28, apr30, "other", ineligible),
        (
            30,
            ineligible,
            "other",
            1,
            "ineligible -> other",
            apr30,
            max_date,
            ineligible,
            "other",
        ),
    ]
    assert {row[10:] for row in rows} == {("FL", "Lee, FL", "Care")}
    assert unmatched[5:] == (
        "other -> other",
        apr30,
        max_date,
        "other",
        "other",
        None,
        None,
        None,
    )


def test_connection_metrics_use_latest_member_visit_as_of_connection_time(
    spark, tmp_path
):
    completions = [
        ("ann", april_datetime(1)),
        ("ann", april_datetime(3, 8)),
        ("bo", april_datetime(3, 12)),
        ("ann", april_datetime(7)),
    ]
    visits = [
        done(str(n), member_id="m", helper_id=helper, completed_at=ts)
        for n, (helper, ts) in enumerate([*completions, ("ann", None)])
    ]
    visits += [
        done(
            "call",
            member_id="m",
            helper_id="bo",
            completed_at=april_datetime(2),
            is_virtual=True,
        )
    ]
    ann_metrics = 4, "≥3", april_datetime(7)
    expected = [
        ("ann", april_datetime(2), *ann_metrics, april_datetime(3, 8), 1, 1),
        ("ann", april_datetime(3, 8), *ann_metrics, april_datetime(3, 8), 1, 2),
        ("ann", april_datetime(3, 8), *ann_metrics, april_datetime(7), 2, 2),
        ("ann", april_datetime(5), *ann_metrics, None, None, 3),
        ("ann", april_datetime(9), *ann_metrics, None, 3, 4),
        ("ann", None, *ann_metrics, None, None, 5),
        ("bo", april_datetime(5), 1, "1", april_datetime(3, 12), None, 1, 1),
        (None, april_datetime(5), 0, "0", None, None, None, 1),
    ]
    favorites = [
        {"helper_id": helper, "valid_from": ts}
        for helper, ts in {row[:2] for row in expected}
    ]
    members = [{"id": "m", "favorite_helpers": [*favorites, None, *favorites]}]
    df = pair_connection_metrics(
        spark, write_tables(tmp_path, visits=visits, members=members)
    )
    actual = map(tuple, df.drop("member_id", "valid_to").collect())
    assert sorted(actual, key=repr) == sorted(expected * 2, key=repr)


def test_tickets_wide_cleans_and_pivots_active_fields(spark, tmp_path):
    entries = [
        (" customfield_10050 ", value) for value in ("9", "10", "10", "unlisted", None)
    ]
    entries += [
        ("customfield_10051", ' "Lee" '),
        ("customfield_10074", None),
        ("priority", '"2"'),
    ]
    entries += [("customfield_10062", "2022-04-01 09:30"), ("customfield_10095", " m")]
    entries += [
        ("customfield_10004", "unlisted"),
        ("timespent", "60"),
        ("timespent", "120"),
    ]
    history = [
        {"issue_id": 1, "field_id": f, "value": v, "is_active": True}
        for f, v in entries
    ]
    history += [
        {
            "issue_id": 1,
            "field_id": "customfield_10052",
            "value": "earlier",
            "is_active": False,
        },
        {
            "issue_id": 2,
            "field_id": "customfield_10062",
            "value": "2022-02-30",
            "is_active": True,
        },
        {"issue_id": 3, "field_id": "priority", "value": "2"},
    ]
    lookup_rows = [("field_option", "9", "Alpha"), ("field_option", "10", '"Zeta"')]
    lookup_rows += [("priority", "2", "High"), ("county", "Lee, FL", "Rural")]
    lookups = [dict(zip(["kind", "id", "name"], row)) for row in lookup_rows]
    members = [{"id": "m", "county": "Lee", "state": "FL", "county_state": "Lee, FL"}]
    data_dir = write_tables(
        tmp_path, issue_field_history=history, lookups=lookups, members=members
    )

    rows = [
        row.asDict().items() for row in sorted(tickets_wide(spark, data_dir).collect())
    ]
    assert [
        {name: value for name, value in row if value is not None} for row in rows
    ] == [
        {
            "issue_id": 1,
            "client_name": "Zeta | Zeta | Alpha",
            "member_name": "Lee",
            "helper_name": "",
            "impact": "",
            "incident_date_time": april_datetime(1, 9, 30),
            "entity_id": "m",
            "time_spent_seconds": "120 | 60",
            "priority": "High",
            "county": "Lee",
            "state": "FL",
            "segmentation": "Rural",
        },
        {"issue_id": 2},
    ]
