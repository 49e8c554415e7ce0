"""Generate small source tables that are dense in edge cases.

All data is synthetic, including the licence numbers and the malformed JSON. Timestamps are sampled
from a coarse grid, so ties and exact boundary values are common. Nullable columns are often null,
and keys are skewed so that one hot key of each kind holds a third of the rows.
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from doorstep.sources.tables import SCHEMAS

_START_TIME = datetime(2022, 3, 12, 23)
_STATES = [
    "pending",
    "pending",
    "accepted",
    "accepted",
    "completed",
    "Pending",
    "",
    None,
]
_ACTIONS = (
    """inserted accepted accepted accepted helper_cancelled helper_cancelled rescheduled
    rescheduled visit_reschedule_ivr partner_handoff updated flagged checked commute_started started
    completed cancelled expired""".split()
)
_STATUSES = ["active", "active_trial", "Active", " active"]
_STATUSES += ["inactive", "inactive_moved", "ineligible"]
_EDGE_CASE_TEXTS = [
    "",
    " ",
    'a "quoted", text',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
]
_EDGE_CASE_TEXTS += [" é 😀 ", "#x", "null"]
_MALFORMED_JSON = [
    "",
    "null",
    "[1]",
    "{'state':'x'}",
    '{"state":"cut',
    '{"state":"x"} junk',
    "7",
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random.random() < null_probability else value

    def any_of(self, values: Sequence):
        return self.maybe(self.random.choice(values))

    def key(self, prefix: str, count: int) -> str:
        """Return a foreign key that is usually valid, often the hot key and sometimes orphaned."""
        index = self.pick(
            0, self.random.randrange(count + 2), self.random.randrange(count)
        )
        return f"{prefix}{index}"

    def moment(self, day_offsets: Sequence[int] = (0,), slots: int = 60) -> datetime:
        offset = timedelta(
            days=self.random.choice(day_offsets),
            minutes=5 * self.random.randrange(slots),
            seconds=self.pick(0, 0, 0, 0, 3, 0.000001, 2.999999, 150),
        )
        return _START_TIME + offset

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 5)
        )

    def visits(self) -> list[dict]:
        day_offsets = [0] * 20 + [-5000, -45, 4, 5, 19, 20, 28, 49, 50]
        rows = [
            {
                "id": f"v{index}",
                "helper_id": self.maybe(self.key("h", 12)),
                "member_id": self.maybe(self.key("m", 15)),
                "scheduled_for": self.maybe(self.moment([*range(-3, 25), 49, 50, -80])),
                "associate_type": self.any_of(["contractor", "employee"]),
                "state": self.any_of(
                    ["completed"] * 5 + ["reviewed", "cancelled", "Completed"]
                ),
                "is_virtual": self.any_of([False] * 8 + [True]),
                "commute_started_at": self.maybe(self.moment(slots=10)),
                "started_at": self.maybe(self.moment(slots=25)),
                "completed_at": self.maybe(self.moment(day_offsets)),
                "observed_duration_mins": self.any_of([0.0, 30.5, 61.0]),
                "visit_distance": self.maybe(
                    self.pick(0.0, 804.5, 1609.0, 5000.25), 0.25
                ),
                "inserted_at": self.pick(
                    datetime(2022, 2, 1), *[self.moment([-9, 0])] * 9
                ),
                "updated_at": self.moment(),
            }
            for index in range(150)
        ]
        rows[0] |= {
            "state": "completed",
            "is_virtual": False,
            "scheduled_for": _START_TIME,
        }
        rows[0] |= {"inserted_at": _START_TIME, "associate_type": "partner"}
        return rows

    def visit_path_nodes(self) -> list[dict]:
        def make_node(node_id: int) -> dict:
            inserted_at = self.moment([0] * 12 + [1, 9, 25])
            drift = (inserted_at - _START_TIME).total_seconds() % 86400 // 1500 * 0.0011
            track_point = -80 + drift + self.random.gauss(
                0, 2e-4
            ), 26 + self.random.gauss(0, 2e-4)
            outliers = (-80.0, 26.0), (0.0, 0.0), (-81.5, 26.0), (179.9, 70.0)
            lon, lat = self.pick(*[track_point] * 40, *outliers)
            delays = 0, 1, 300, 7200, 7200.000001, -1, 90_000
            return {
                "id": node_id,
                "visit_id": self.key("v", 40),
                "account_id": self.maybe(self.key("a", 4)),
                "inserted_at": inserted_at,
                "updated_at": inserted_at + timedelta(seconds=self.pick(*delays)),
                "lon": self.maybe(lon, 0.03),
                "lat": self.maybe(lat, 0.03),
                "type": self.maybe(self._marker_for(inserted_at), 0.7),
                "odometer": self.any_of([0.0, 100.5, 4827.0]),
                "accuracy": self.any_of([5.0, 5.0, 5.0, 100.0, 100.5]),
                "is_moving": self.any_of([True, False]),
                "speed": self.any_of([-1.0, 0.0, 1.2, 14.0]),
                "activity_type": self.any_of(
                    ["still", *["in_vehicle"] * 2, "unknown", "Still"]
                ),
            }

        return [
            make_node(node_id) for node_id in self.random.sample(range(10_000), 1500)
        ]

    def _marker_for(self, timestamp: datetime) -> str:
        hours = (timestamp - _START_TIME) / timedelta(hours=1)
        expected = "commute" if hours < 1 else "start" if hours < 2.5 else "complete"
        return self.pick(*[expected] * 15, "start", "Start") if hours < 4.5 else "pause"

    def _payload(self) -> str | None:
        flag_values = [True, False, "true", "false", "unsure", 1, None]
        times = [
            "2022-03-13T02:30:00Z",
            "2022-03-13T04:30:00+02:00",
            "2022-03-13T01:00:00.75Z",
        ]
        choices = {
            "state": _STATES,
            "helper_id": ["h0", "h1", "p0", None, None, None],
            "visit_partner_id": ["p0", "h1", None],
            "required_vehicle_type": ["van", "Van", None],
            "is_virtual": flag_values,
            "favorite_helpers_only": flag_values,
            "scheduled_for": [*times, "2022-02-30T10:00:00Z", "soon", "2022", None],
            "audit": [{"state": "nested"}],
            "State": ["other case"],
        }
        keys = self.random.sample(sorted(choices), self.random.randrange(7))
        valid_json = json.dumps({key: self.random.choice(choices[key]) for key in keys})
        return self.any_of([valid_json] * 50 + _MALFORMED_JSON)

    def visit_events(self) -> list[dict]:
        return self.with_copies(
            [
                {
                    "id": f"e{index}",
                    "visit_id": self.key("v", 60),
                    "account_id": self.maybe(self.key("a", 20)),
                    "helper_id": self.maybe(self.key("h", 12)),
                    "action": self.any_of(_ACTIONS),
                    "reason_code": self.any_of(_EDGE_CASE_TEXTS),
                    "inserted_at": self.moment([0] * 20 + [1, 2, 25, 49, -90]),
                    "updated_at": self.moment([0, 19, 25, 34, 45], slots=14),
                    "data_after_change": self._payload(),
                    "data_before_change": self._payload(),
                }
                for index in range(900)
            ]
        )

    def _call_parameters(self) -> str:
        return json.dumps(
            {"visit_id": self.key("v", 60), "reason": self.any_of(_EDGE_CASE_TEXTS)}
        )

    def contact_logs(self) -> list[dict]:
        codes = [
            "vs_no_answer",
            "TVS_X then (VS-A) VS_B",
            "ßvs_a évs_straße",
            "VS",
            "vs. VSVS",
        ]
        return self.with_copies(
            [
                {
                    "id": f"c{index}",
                    "source_table": self.pick(
                        *["communication_logs"] * 3,
                        "visit_comments",
                        "ivr_calls",
                        "letters",
                    ),
                    "visit_id": self.maybe(self.key("v", 60)),
                    "type": self.any_of(["PN", "PN", "PN", "pn", "SMS"]),
                    "recipient": self.any_of(
                        [*["Account a0"] * 2, "Account ", "account a0"]
                    ),
                    "notification_name": self.any_of(["offer", "reminder"]),
                    "creator_id": self.maybe(self.key("a", 20)),
                    "content": self.any_of(
                        [*_EDGE_CASE_TEXTS, *codes, "long " * 3000 + "VS_END"]
                    ),
                    "status": self.any_of(["busy", "Done"]),
                    "params": self.any_of(
                        [self._call_parameters()] * 20 + _MALFORMED_JSON
                    ),
                    "inserted_at": self.moment([0, 0, 0, -1]),
                    "updated_at": self.moment(),
                }
                for index in range(500)
            ]
        )

    def app_events(self) -> list[dict]:
        event_names = [
            "cancel_visit_button_clicked",
            "yes_cancel_clicked",
            "map_opened",
        ]
        rows = [
            {
                "id": f"t{self.random.randrange(300)}",
                "event_name": self.pick(*event_names),
                "visit_id": self.maybe(self.key("v", 40)),
                "user_id": self.maybe(self.key("a", 2)),
                "context_traits_helper_id": self.maybe("h0"),
                "latitude": self.maybe(26.001),
                "longitude": self.maybe(-80.002),
                "original_timestamp": self.maybe(
                    self.moment([0] * 12 + [1, -4000, 900])
                ),
                "sent_at": self.maybe(self.moment()),
                "event_timestamp": self.maybe(self.moment()),
                "received_at": self.moment(slots=3),
            }
            for _ in range(400)
        ]
        base_event = {"id": "t0", "received_at": _START_TIME}
        rows.append(base_event | {"event_name": "app_opened", "latency_ms": 7})
        rows.append(
            base_event | {"event_name": "pin_moved", "latitude": 1.0, "longitude": 2.0}
        )
        rows.append(base_event | {"event_name": "app_closed", "visit_id": "unknown"})
        return self.with_copies(rows)

    def visit_records(self) -> list[dict]:
        question = "Ride or errand given: "
        answers = ["Y", "Yes", "NO", "no", f"YES; {question}NO"]
        durations = [-5, 0, 5, 5, 10, 30, 1_000_000]

        def make_record(record_id: int) -> dict:
            inserted_at = self.moment()
            return {
                "id": record_id,
                "kind": self.pick(
                    "path", "map_distance", "rating", "task", *["bonus"] * 3
                ),
                "visit_id": self.key("v", 60),
                "inserted_at": inserted_at,
                "visit_distance": self.any_of([0.0, 1609.0, 2500.5]),
                "commute_miles_one_way": self.any_of([0.0, 2.5, 11.0]),
                "additional_tasks_completed": self.maybe(
                    question + self.pick(*answers)
                ),
                "task_id": self.maybe(self.key("task", 3)),
                "amount_in_cents": self.any_of([0, 250, 1099]),
                "valid_until": self.maybe(
                    inserted_at + timedelta(minutes=self.pick(*durations))
                ),
            }

        return [make_record(record_id) for record_id in range(800)]

    def accounts(self) -> list[dict]:
        permissions = [
            '{"admin":true}',
            '{"admin":"true"}',
            '{"admin":tr',
            '{"a":{"admin":true}}',
            "{}",
        ]
        licences = [
            {"drivers_license_number": number} for number in ("X-000-TEST", "", None)
        ]
        applications = [
            json.dumps({"applicant": {"data": data}}) for data in (*licences, {})
        ]
        return [
            {
                "id": f"a{index}",
                "permissions": (
                    self.any_of([*permissions, '{"admin":1}']) if index else "{}"
                ),
                "helper_id": self.maybe(self.key("h", 12), 0.2),
                "vehicle": self.any_of(["car", "van", "none"]),
                "application_data": self.any_of([*applications, applications[0][:-1]]),
                "vehicle_insurance_approved_by_id": self.maybe("a1", 0.3),
            }
            for index in range(20)
        ]

    def helper_snapshots(self) -> list[dict]:
        def make_snapshot() -> dict:
            start = self.moment([0] * 9 + [-30, 50])
            return {
                "helper_id": self.key("h", 8),
                "vehicle": self.any_of(["car", "van", "Van"]),
                "valid_from": start,
                "valid_to": self.maybe(
                    start + timedelta(minutes=self.pick(-5, 0, 5, 20)), 0.05
                ),
            }

        return self.with_copies([make_snapshot() for _ in range(250)])

    def members(self) -> list[dict]:
        def make_favorite() -> dict:
            return {
                "helper_id": self.maybe(self.key("h", 12)),
                "valid_from": self.maybe(self.moment([0, 0, 0, 0, 28, 21])),
                "valid_to": self.maybe(self.moment(), 0.5),
            }

        return [
            {
                "id": f"m{index}",
                "business_id": self.maybe(self.key("b", 3)),
                "organization_name": self.any_of(["North", "South"]),
                "state": self.any_of(["FL", "FL", "GA"]),
                "county": self.maybe("Lee"),
                "county_state": self.any_of(["Lee, FL", "lee, fl", "Bay, FL"]),
                "favorite_helpers": self.maybe(
                    [
                        self.maybe(make_favorite())
                        for _ in range(self.pick(0, 2, 5) if index else 60)
                    ],
                    0.1 if index else 0,
                ),
            }
            for index in range(15)
        ]

    def member_status_log(self) -> list[dict]:
        day_offsets = [0] * 8 + [-4500, -300, -254, -100, -40, -1, 1, 19, 48, 49, 60]
        return self.with_copies(
            [
                {
                    "id": index,
                    "member_id": self.key("m", 40),
                    "old_status": self.any_of(_STATUSES[:3]),
                    "new_status": self.any_of(_STATUSES),
                    "inserted_at": self.moment(day_offsets, slots=25),
                }
                for index in range(300)
            ]
        )

    def issue_field_history(self) -> list[dict]:
        values_by_field = {
            "status": ["open", "waiting", "closed", "closed", "Closed"],
            "priority": ["1", ' "1" ', "9"],
            "customfield_10050": ["1", "2", " 1", "3", "10"],
            "customfield_10095": ["m0", '" m1"', "m2", "m99"],
            "customfield_10062": [
                "2022-03-13 02:30:00",
                '"2022-03-01"',
                "2022-02-30",
                "soon",
            ],
            "customfield_10051": _EDGE_CASE_TEXTS,
            "summary": _EDGE_CASE_TEXTS,
        }

        def make_entry() -> dict:
            field = self.pick("status", *values_by_field)
            return {
                "issue_id": int(self.key("", 80)),
                "field_id": self.pick(field, field, field, f" {field} ", field.upper()),
                "value": self.any_of(values_by_field[field]),
                "is_active": self.any_of([True, True, False]),
                "updated_at": self.maybe(self.moment([0, 0, 0, -30, 49], slots=14)),
            }

        return self.with_copies([make_entry() for _ in range(600)])

    def lookups(self) -> list[dict]:
        columns = ("kind", "id", "name", "parent_id", "task_id", "requires_vehicle")
        rows = [
            ("task", "task0", "Ride", None, None, True),
            ("task", "task1", "Chat", None, None, False),
            ("task", "task2"),
            ("business", "b0"),
            ("business", "b1"),
            ("business_policy", "p0", None, "b0"),
            ("business_policy", "p1", None, "b1"),
            ("business_policy", "p2", None, "b2"),
            ("allowed_task", "1", None, "p0", "task0"),
            ("allowed_task", "2", None, "p0", "task0"),
            ("allowed_task", "3", None, "p1", "task2"),
            ("allowed_task", "4", None, "p2", "task0"),
            ("county", "Lee, FL", "urban"),
            ("county", "Bay, FL"),
            ("priority", "1", "High"),
            ("field_option", "1", ' "Zeta" '),
            ("field_option", "2", "Alpha"),
            ("field_option", "3"),
            ("bot", "a2", "night bot"),
            ("bot", "a3"),
            ("bot", "a21", "bot without account"),
        ]
        return [dict(zip(columns, row)) for row in rows]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}
