"""Test connected components and Markov chains against brute-force implementations."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from doorstep.operators.chains import reach_probabilities
from doorstep.plans.history.lifecycle import visit_completion_odds
from doorstep.plans.members.connections import care_network_components
from tests.support import find_connected_components, read_rows, write_tables


def test_connected_components_match_brute_force(spark, tmp_path, either_slicing):
    chain = [(f"m{n}", f"h{n + step}") for n in range(100) for step in (0, 1)]
    star = [(f"s{n}", "agency") for n in range(50)]
    visit_pairs = [
        *chain,
        *star,
        ("same", "same"),
        ("h0", "m0"),
        ("", "é"),
        ("m0", "h0"),
    ]
    timestamps = dict.fromkeys(["inserted_at", "updated_at"], datetime(2022, 3, 1))
    completed = [
        (*pair, "completed") for pair in [*visit_pairs, (None, "h1"), ("lone", None)]
    ]
    visits = [
        {
            "id": str(n),
            "member_id": member,
            "helper_id": helper,
            "state": state,
            **timestamps,
        }
        for n, (member, helper, state) in enumerate(
            [*completed, ("m0", "agency", "cancelled")]
        )
    ]
    favorites = [{"helper_id": "agency"}, None, {}]
    members = [{"id": "fan", "favorite_helpers": favorites}, {"id": "none"}]

    edges = [
        (("member", m), ("helper", h)) for m, h in [*visit_pairs, ("fan", "agency")]
    ]
    expected = []
    for component in find_connected_components(edges):
        ids = [person_id for role, person_id in component if role == "member"]
        expected += [
            (*node, min(ids), len(ids), len(component) - len(ids)) for node in component
        ]
    df = care_network_components(
        spark, write_tables(tmp_path, visits=visits, members=members)
    )
    assert sorted(df.collect()) == sorted(expected)


def test_completion_probabilities_match_fixed_point_iteration(
    spark, awkward_dir, either_slicing
):
    terminal = {"completed", "cancelled", "expired", "terminated"}
    events = {
        event["id"]: event for event in read_rows(awkward_dir, "visit_events")
    }.values()
    sequences = defaultdict(list)
    for event in sorted(events, key=lambda event: (event["inserted_at"], event["id"])):
        actions = sequences[event["visit_id"]]
        if event["action"] not in (None, "flagged", "checked") and not terminal & set(
            actions
        ):
            actions.append(event["action"])
    transitions = {action: Counter() for seq in sequences.values() for action in seq}
    for action, next_action in (
        pair for seq in sequences.values() for pair in pairwise(seq)
    ):
        transitions[action][next_action] += 1
    probs = {action: float(action == "completed") for action in transitions}
    for _ in range(2000):
        for action, counts in transitions.items():
            if counts:
                probs[action] = (
                    sum(probs[dst] * n for dst, n in counts.items()) / counts.total()
                )

    rows = visit_completion_odds(spark, awkward_dir).collect()
    assert dict(row[:2] for row in rows) == {
        src: transitions[src].total() for src in transitions
    }
    assert {row.action: row.completion_probability for row in rows} == pytest.approx(
        probs
    )


def test_reach_probabilities_handle_loops_and_closed_classes(spark):
    edges = [
        ("a", "a", 1000),
        ("a", "b", 3),
        ("a", "x", 1),
        ("b", "goal", 999),
        ("b", "a", 1),
    ]
    edges += [("x", "y", 5), ("y", "x", 5), ("goal", "x", 2)]
    transitions_df = spark.createDataFrame(
        edges, "state string, next_state string, count long"
    )
    prob_b = 0.999 / (1 - 0.001 * 0.75)
    actual = dict(reach_probabilities(transitions_df, "goal").collect())
    assert actual == pytest.approx(
        {"goal": 1, "b": prob_b, "a": 0.75 * prob_b}, abs=1e-11
    )


def test_reach_probabilities_are_exact_for_cycle_with_low_exit_probability(spark):
    cycle = [(f"s{n}", f"s{(n + 1) % 20}", 10**15) for n in range(20)]
    edges = [*cycle, ("s0", "goal", 1), ("s0", "lost", 3)]
    transitions_df = spark.createDataFrame(
        edges, "state string, next_state string, count long"
    )
    actual = dict(reach_probabilities(transitions_df, "goal").collect())
    assert actual == pytest.approx(
        {"goal": 1} | {state: 0.25 for state, *_ in cycle}, abs=1e-12
    )
