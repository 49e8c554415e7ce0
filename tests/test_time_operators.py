"""Test as-of joins, interval joins, percentiles and rolling means against reference results."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from doorstep.operators.as_of import as_of_join
from doorstep.operators.intervals import expand_days, interval_join
from doorstep.operators.latest import latest_per_key
from doorstep.operators.percentiles import describe_groups
from doorstep.operators.rolling import rolling_means


def timestamp_at_minute(minute):
    return None if minute is None else datetime(2022, 3, 13) + timedelta(minutes=minute)


@pytest.mark.parametrize(
    ("options", "at_five"),
    [
        ({}, ("b", "c")),
        ({"same_time": "after"}, (None, "a")),
        ({"first_of_ties": True}, ("a", "c")),
    ],
)
def test_as_of_join_respects_tie_breaking_options(spark, options, at_five):
    history_rows = [
        ("k", 5, "b"),
        ("k", 5, "a"),
        ("k", 9, "c"),
        ("k", None, "d"),
        (None, 1, "e"),
    ]
    history_df = spark.createDataFrame(
        history_rows, "key string, time int, name string"
    )
    left_rows = [("k", 1), ("k", 5), ("k", 10), ("k", None), (None, 2), ("other", 6)]
    left_df = spark.createDataFrame(left_rows, "key string, time int")
    joined_df = as_of_join(
        left_df, history_df, ["key"], "time", tie_break=["name"], **options
    )
    matches = joined_df.select("time", "before.name", "after.name").collect()
    actual = {time: (before, after) for time, before, after in matches}
    unmatched = dict.fromkeys([None, 2, 6], (None, None))
    assert actual == {1: (None, "a"), 5: at_five, 10: ("c", None), **unmatched}


@pytest.mark.parametrize("end_inclusive", [True, False])
@pytest.mark.parametrize("period_count", [20, 600])
def test_interval_join_matches_brute_force(
    spark, either_slicing, end_inclusive, period_count
):
    rng = random.Random(period_count)
    keys = ["hot", "hot", "hot", "cold", None]
    minutes = [None, *range(-5, 220)]
    points = [
        (rng.choice(keys), n, timestamp_at_minute(rng.choice(minutes)))
        for n in range(300)
    ]
    periods = []
    for period_id in range(period_count):
        start, duration = rng.randrange(200), rng.choice(
            [0, 1, 1, 3, -1] * 5 + [10**9, None]
        )
        end = None if duration is None else start + duration
        periods.append(
            (
                rng.choice(keys),
                period_id,
                timestamp_at_minute(start),
                timestamp_at_minute(end),
            )
        )

    def is_match(period, key, time):
        period_key, _, start, end = period
        comparable = key and key == period_key and time and end
        return (
            comparable
            and start <= time
            and (time <= end if end_inclusive else time < end)
        )

    expected = [
        (point_id, matched_id)
        for key, point_id, time in points
        for matched_id in [
            period[1] for period in periods if is_match(period, key, time)
        ]
        or [None]
    ]
    joined_df = interval_join(
        spark.createDataFrame(points, "key string, point int, time timestamp_ntz"),
        spark.createDataFrame(
            periods, "key string, period int, a timestamp_ntz, b timestamp_ntz"
        ),
        ["key"],
        "time",
        "a",
        "b",
        end_inclusive=end_inclusive,
    )
    assert sorted(joined_df.select("point", "period").collect()) == expected


def test_expand_days_skips_reversed_and_open_ended_ranges(spark):
    start, end = date(2022, 2, 28), date(2022, 3, 1)
    ranges_df = spark.createDataFrame(
        [(start, end), (end, start), (start, None)], "a date, b date"
    )
    assert [row.day for row in expand_days(ranges_df, "a", "b", "day").collect()] == [
        start,
        end,
    ]


def test_latest_per_key_prefers_non_null_versions_and_groups_null_keys(spark):
    rows = [("a", 1), ("a", None), ("a", 2), (None, 1), (None, 3), ("b", None)]
    df = latest_per_key(
        spark.createDataFrame(rows, ["key", "version"]), ["key"], ["version"]
    )
    assert dict(df.collect()) == {"a": 2, None: 3, "b": None}


def test_percentiles_match_numpy(spark, either_slicing):
    rng = random.Random(2)
    groups = {
        "many": [rng.randrange(90) / 4 for _ in range(500)],
        None: [1.0, 2.0],
        "one": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("none", None)], "key string, value double")
    quantiles = {"p0": 0.0, "p33": 0.33, "p50": 0.5, "p100": 1.0}
    stats_df = describe_groups(df, ["key"], "value", quantiles)
    stats_by_key = {row.key: row for row in stats_df.collect()}
    assert stats_by_key["none"][1:] == (1, 0, None, None, None, None, None)
    for key, values in groups.items():
        expected = [len(values) + 1, len(values), np.mean(values)]
        expected += list(np.quantile(values, list(quantiles.values())))
        assert list(stats_by_key[key][1:]) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("window", "min_count", "skip_zeros"), [(1, 1, False), (3, 2, False), (4, 2, True)]
)
def test_rolling_means_match_pandas_across_blocks(spark, window, min_count, skip_zeros):
    rng = random.Random(window)
    values = [rng.choice([None, 0.0, rng.random()]) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(values)), "day int, value double")
    means_df = rolling_means(
        df, ["day"], {"mean": "value"}, window, min_count, skip_zeros=skip_zeros
    )

    series = pd.Series(values, dtype=float)
    if skip_zeros:
        expected = series.where(series != 0).rolling(window, min_count).mean().fillna(0)
    else:
        expected = series.rolling(window, min_count).mean()
    newest_first = means_df.orderBy("recency_rank").toPandas()
    assert list(newest_first["recency_rank"]) == list(
        range(1, len(values) - window + 1)
    )
    np.testing.assert_allclose(
        newest_first["mean"][::-1], expected[window:], atol=1e-12
    )


def test_rolling_means_reject_min_count_above_window_size(spark):
    with pytest.raises(ValueError, match="min_count"):
        rolling_means(spark.range(3), ["id"], {"mean": "id"}, window=2, min_count=3)
