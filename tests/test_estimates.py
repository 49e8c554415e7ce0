"""Test that approximate aggregations and ML models meet their accuracy targets."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pandas as pd
import pytest

from doorstep.jobs import PREDICTIONS
from doorstep.plans.learning.early_warnings import (
    commute_time_model,
    helper_cancel_risk_model,
)
from doorstep.plans.learning.motion import (
    ACTIVITIES,
    activity_type_model,
    transport_answer_model,
)
from doorstep.plans.learning.recommendations import helper_recommendations
from doorstep.plans.tracking.fleet import approx_active_accounts, approx_gap_percentiles
from doorstep.session import setting
from tests.support import read_rows, sample_dir, write_tables

CUTOFF = datetime(2022, 4, 1)


@pytest.fixture(scope="module")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(predictions_df, label_col, score_col):
    pdf = predictions_df.select(label_col, score_col).dropna().toPandas()
    is_positive = pdf[label_col].astype(bool)
    ranks = pd.Series(pdf[score_col]).rank()[is_positive]
    n_pos = is_positive.sum()
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(pdf) - n_pos))


def test_gap_percentile_rank_error_is_within_one_percent(spark, data_dir):
    nodes = read_rows(data_dir, "visit_path_nodes")
    gaps = defaultdict(list)
    for a, b in pairwise(
        sorted(nodes, key=lambda n: (n["visit_id"], n["inserted_at"], n["id"]))
    ):
        if a["visit_id"] == b["visit_id"]:
            gaps[b["activity_type"]].append(
                (b["inserted_at"] - a["inserted_at"]).total_seconds()
            )
    rows = approx_gap_percentiles(spark, data_dir).collect()
    assert dict(row[:2] for row in rows) == {
        activity: len(secs) for activity, secs in gaps.items()
    }
    for row in rows:
        sorted_gaps, n = sorted(gaps[row.activity_type]), row.gap_count
        for percent in (10, 25, 50, 75, 90):
            low = max(1, (percent - 1) * n // 100)
            high = math.ceil((percent + 1) * n / 100)
            assert (
                sorted_gaps[low - 1] <= row[f"sec_p{percent}"] <= sorted_gaps[high - 1]
            )


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    counts = defaultdict(Counter)
    for node in read_rows(data_dir, "visit_path_nodes"):
        counts[node["inserted_at"].date()][node["account_id"]] += 1
    rows = approx_active_accounts(spark, data_dir).collect()
    assert {row.date: row.node_count for row in rows} == {
        d: c.total() for d, c in counts.items()
    }
    for row in rows:
        for days in (1, 7, 28):
            window_counts = [
                counts[day] for day in counts if 0 <= (row.date - day).days < days
            ]
            exact = len(set().union(*window_counts) - {None})
            assert row[f"accounts_{days}d"] == pytest.approx(exact, rel=0.05, abs=2)


def test_activity_model_beats_majority_baseline_and_is_deterministic(spark, large_dir):
    nodes = read_rows(large_dir, "visit_path_nodes")
    labelled = [node for node in nodes if node["activity_type"] in ACTIVITIES]
    majority = statistics.mode(
        n["activity_type"] for n in labelled if n["inserted_at"] < CUTOFF
    )
    labels = {
        n["id"]: n["activity_type"] for n in labelled if n["inserted_at"] >= CUTOFF
    }

    def predict():
        return dict(activity_type_model(spark, large_dir).drop("visit_id").collect())

    predicted = predict()
    assert set(predicted) == {
        node["id"] for node in nodes if node["inserted_at"] >= CUTOFF
    }
    accuracy = statistics.mean(
        predicted[node_id] == label for node_id, label in labels.items()
    )
    assert (
        accuracy
        >= statistics.mean(label == majority for label in labels.values()) + 0.15
    )
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert predict() == predicted


def test_cancel_risk_model_meets_auc_threshold(spark, large_dir):
    assert (
        area_under_roc(helper_cancel_risk_model(spark, large_dir), "withdrew", "risk")
        >= 0.6
    )


def test_cancel_risk_has_no_leakage_from_future_events(spark, tmp_path):
    events = read_rows(sample_dir("sf0.01"), "visit_events")
    earlier = [
        event for event in events if event["inserted_at"] < datetime(2022, 4, 10)
    ]

    def score(data_dir):
        return dict(
            helper_cancel_risk_model(spark, data_dir)
            .select("event_id", "risk")
            .collect()
        )

    partial = score(write_tables(tmp_path, visit_events=earlier))
    full = score(sample_dir("sf0.01"))
    assert partial and partial == pytest.approx(
        {event_id: full[event_id] for event_id in partial}
    )


def test_transport_model_meets_auc_threshold(spark, large_dir):
    predictions_df = transport_answer_model(spark, large_dir)
    assert (
        area_under_roc(predictions_df, "transpo_response", "ride_probability") >= 0.75
    )


def test_commute_time_model_beats_median_baseline(spark, large_dir):
    minutes = [
        (visit["started_at"] - visit["commute_started_at"]).total_seconds() / 60
        for visit in read_rows(large_dir, "visits")
        if visit["started_at"]
        and visit["commute_started_at"]
        and visit["started_at"] < CUTOFF
    ]
    median = statistics.median(duration for duration in minutes if 1 <= duration <= 180)
    pdf = commute_time_model(spark, large_dir).toPandas()
    assert pdf.predicted_minutes.between(1, 180).all()
    mae = (pdf.predicted_minutes - pdf.actual_minutes).abs().mean()
    assert mae <= 0.75 * (median - pdf.actual_minutes).abs().mean()


def split_helpers_at_cutoff(data_dir):
    """Return each member's helpers from visits completed before, and on or after, the cutoff."""
    before, after = defaultdict(set), defaultdict(set)
    for visit in read_rows(data_dir, "visits"):
        is_valid = None not in (
            visit["member_id"],
            visit["helper_id"],
            visit["completed_at"],
        )
        if is_valid and visit["state"] in ("completed", "reviewed"):
            split = before if visit["completed_at"] < CUTOFF else after
            split[visit["member_id"]].add(visit["helper_id"])
    return before, after


def collect_suggestions(spark, data_dir):
    by_member = defaultdict(list)
    for row in (
        helper_recommendations(spark, data_dir).orderBy("suggestion_rank").collect()
    ):
        by_member[row.member_id].append(row)
    return by_member


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train, test = split_helpers_at_cutoff(large_dir)
    popularity = Counter(helper for helpers in train.values() for helper in helpers)
    ranked = sorted(popularity, key=lambda helper: (-popularity[helper], helper))
    suggested = collect_suggestions(spark, large_dir)
    hits = sum(
        any(row.helper_id in test[member] for row in suggested[member])
        for member in train
    )
    baseline = sum(
        bool(test[m] & set([h for h in ranked if h not in train[m]][:5])) for m in train
    )
    assert hits >= 1.5 * baseline > 0


def test_recommends_up_to_five_unseen_helpers_per_member(
    spark, awkward_dir, either_slicing
):
    train, _ = split_helpers_at_cutoff(awkward_dir)
    suggested = collect_suggestions(spark, awkward_dir)
    assert set(suggested) <= set(train)
    for member, helpers in train.items():
        unseen, rows = set().union(*train.values()) - helpers, suggested[member]
        assert [row.suggestion_rank for row in rows] == list(
            range(1, min(5, len(unseen)) + 1)
        )
        assert len({row.helper_id for row in rows} & unseen) == len(rows)
        assert all(higher.score >= lower.score for higher, lower in pairwise(rows))


@pytest.mark.parametrize("job", PREDICTIONS)
def test_prediction_jobs_handle_empty_training_set(spark, awkward_dir, job):
    rows = job(spark, awkward_dir, cutoff=datetime(2000, 1, 1)).collect()
    assert {row[-1] for row in rows} <= {None, 0.5}
