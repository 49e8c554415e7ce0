"""Test stop detection, path simplification and clustering against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from doorstep.operators import paths
from doorstep.plans.tracking.places import (
    track_simplification,
    track_stops,
    visit_place_clusters,
)
from doorstep.plans.tracking.tracks import build_tracks
from doorstep.scratch import SLICE_ROWS_SETTING, materialize
from doorstep.session import setting
from tests.support import find_connected_components, read_rows, sample_dir, write_tables

START_TIME = datetime(2022, 3, 1)
METERS_PER_DEGREE = 111_195.08


def meters(a, b):
    lat1, lat2, dlon = map(math.radians, (a["lat"], b["lat"], b["lon"] - a["lon"]))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin(dlon / 2) ** 2
    haversine = math.sin((lat2 - lat1) / 2) ** 2 + lon_term
    return 2 * 6371008.8 * math.asin(math.sqrt(haversine))


def read_located_tracks(data_dir):
    tracks = defaultdict(list)
    nodes = read_rows(data_dir, "visit_path_nodes")
    for node in sorted(nodes, key=lambda node: (node["inserted_at"], node["id"])):
        if None not in (node["lon"], node["lat"]):
            tracks[node["visit_id"]].append(node)
    return tracks


def node(node_id, visit_id, lon, lat, **overrides):
    ts = START_TIME + timedelta(minutes=node_id)
    return {
        "id": node_id,
        "visit_id": visit_id,
        "inserted_at": ts,
        "lon": lon,
        "lat": lat,
    } | overrides


def expected_stops(data_dir):
    for visit, track in read_located_tracks(data_dir).items():
        runs = []
        for point in track:
            if not runs or meters(runs[-1][0], point) > 150:
                runs.append([])
            runs[-1].append(point)
        spans = [(run, run[0]["inserted_at"], run[-1]["inserted_at"]) for run in runs]
        stops = [span for span in spans if span[2] - span[1] >= timedelta(minutes=10)]
        for stop_num, (run, start, end) in enumerate(stops, 1):
            yield visit, stop_num, run[0]["id"], run[0]["lon"], run[0][
                "lat"
            ], start, end, len(run)


def test_stops_match_sequential_scan(spark, awkward_dir, either_slicing):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 17):
        actual = track_stops(spark, awkward_dir).collect()
        assert sorted(actual) == sorted(expected_stops(awkward_dir))


def test_stops_and_slow_drift_span_slice_boundaries(spark, tmp_path, tiny_slices):
    parked = [node(n, "parked", 10 + n % 7 * 1e-4, 50.0) for n in range(400)]
    drifting = [node(1000 + n, "drifting", 10.0, 50 + n * 8e-5) for n in range(60)]
    data_dir = write_tables(tmp_path, visit_path_nodes=parked + drifting)
    assert sorted(track_stops(spark, data_dir).collect()) == sorted(
        expected_stops(data_dir)
    )


def generate_random_tracks(num_points):
    """Generate one track per motion pattern, such as drift, jitter, spiral and jump.

    Each pattern maps a step index to an (east, north) offset in metres.
    """
    rng = random.Random(8)
    patterns = {
        "still": lambda n: (0, 0),
        "creeping": lambda n: (0, 0.31 * n),
        "drifting": lambda n: (7.1 * n, 0),
        "jittering": lambda n: (rng.gauss(0, 30), rng.gauss(0, 30)),
        "unsteady": lambda n: (0.4 * n + rng.gauss(0, 10), rng.gauss(0, 10)),
        "spiralling": lambda n: (
            0.05 * n * math.cos(n / 150),
            0.05 * n * math.sin(n / 150),
        ),
        "jumping": lambda n: (rng.gauss(0, 5), 4000 * (rng.random() < 0.004)),
    }
    offsets = [
        (name, *pattern(n))
        for name, pattern in patterns.items()
        for n in range(num_points)
    ]
    return [
        node(node_id, name, 10 + east / METERS_PER_DEGREE, north / METERS_PER_DEGREE)
        for node_id, (name, east, north) in enumerate(offsets)
    ]


def test_stop_detection_on_hot_keys_takes_logarithmic_passes(
    spark, tmp_path, monkeypatch
):
    passes = []
    monkeypatch.setattr(
        paths, "materialize", lambda df: passes.append(1) or materialize(df)
    )
    data_dir = write_tables(tmp_path, visit_path_nodes=generate_random_tracks(3000))
    with setting(spark, SLICE_ROWS_SETTING, 60):
        assert sorted(track_stops(spark, data_dir).collect()) == sorted(
            expected_stops(data_dir)
        )
    assert len(passes) == 1 + math.ceil(math.log2(3000 / 60))


def test_hot_keys_are_scanned_once_and_only_stops_are_materialized(
    spark, tmp_path, monkeypatch
):
    captured = []
    monkeypatch.setattr(
        paths, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    # Synthetic track that alternates between driving for 80 minutes and parking for 20.
    nodes = [
        node(n, "stuck", 0.01 * (n - max(0, n % 100 - 80)), 50.0) for n in range(2000)
    ]
    data_dir = write_tables(tmp_path, visit_path_nodes=nodes)
    with setting(spark, SLICE_ROWS_SETTING, 500):
        stops_df = track_stops(spark, data_dir)
    scans = [
        df for df in (*captured, stops_df) if "visit_path_nodes" in str(df.inputFiles())
    ]
    assert len(scans) == 1 and scans[0].count() < 50
    assert sorted(stops_df.collect()) == sorted(expected_stops(data_dir))


def test_cartesian_coordinates_are_computed_after_sort(spark, awkward_dir, capsys):
    track_stops(spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("COS(") < plan.rindex("- Sort ") < plan.rindex("Exchange")


def test_slicing_preserves_anchored_runs_of_any_length(spark):
    rows = [tuple(point.values()) for point in generate_random_tracks(1500)]
    schema = "id long not null, visit_id string, inserted_at timestamp_ntz, lon double, lat double"
    df = spark.createDataFrame(rows, schema)
    unsliced = sorted(paths.anchored_runs(build_tracks(df), df, 25).collect())
    with setting(spark, SLICE_ROWS_SETTING, 150):
        assert (
            sorted(paths.anchored_runs(build_tracks(df), df, 25).collect()) == unsliced
        )
    assert sum(run.points for run in unsliced) == len(rows)


def test_stop_detection_handles_nulls_and_duplicate_nodes(
    spark, tmp_path, either_slicing
):
    def make_track(visit_id):
        return [node(n, visit_id, 10.0 + n // 30, 50.0) for n in range(60)]

    def make_stop(visit_id, stop_num, first_id, node_count):
        times = [
            START_TIME + timedelta(minutes=minute)
            for minute in (first_id, first_id + 29)
        ]
        return (
            visit_id,
            stop_num,
            first_id,
            10.0 + first_id // 30,
            50.0,
            *times,
            node_count,
        )

    null_rows = [
        node(99, "undated", 10.0, 50.0, inserted_at=None),
        node(7, "twice", None, 50.0),
    ]
    nodes = (
        make_track(None) + 2 * make_track("twice") + make_track("undated") + null_rows
    )
    actual = track_stops(
        spark, write_tables(tmp_path, visit_path_nodes=nodes)
    ).collect()
    expected = [
        (None, 1, 0, 30),
        (None, 2, 30, 30),
        ("twice", 1, 0, 60),
        ("twice", 2, 30, 60),
    ]
    expected += [("undated", 1, 30, 30)]
    assert Counter(map(tuple, actual)) == Counter(make_stop(*args) for args in expected)
    assert track_stops(spark, write_tables(tmp_path / "empty")).isEmpty()


def test_slicing_preserves_simplified_tracks(spark, tmp_path):
    nodes = generate_random_tracks(2000)
    nodes[7000]["type"] = "start"
    data_dir = write_tables(tmp_path, visit_path_nodes=nodes)
    unsliced = sorted(track_simplification(spark, data_dir).collect())
    with setting(spark, SLICE_ROWS_SETTING, 300):
        assert sorted(track_simplification(spark, data_dir).collect()) == unsliced
    sizes = Counter(row.visit_id for row in unsliced)
    assert (sizes["still"], sizes["drifting"]) == (2, 2)


def distance_to_segment(point, start, end):
    dx = end["lon"] - start["lon"]
    dy = end["lat"] - start["lat"]
    px = point["lon"] - start["lon"]
    py = point["lat"] - start["lat"]
    projection = (
        min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.hypot(px - projection * dx, py - projection * dy)


def count_simplified_interior_points(line):
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line[1:-1]]
    if max(distances, default=0) <= 0.0005:
        return 0
    split = distances.index(max(distances)) + 1
    return (
        1
        + count_simplified_interior_points(line[: split + 1])
        + count_simplified_interior_points(line[split:])
    )


@pytest.mark.parametrize("rows_per_slice", [200, 1_000_000])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_simplified_tracks_meet_error_and_size_bounds(
    spark, awkward_dir, tables, rows_per_slice
):
    data_dir = sample_dir("sf0.01") if tables == "sample" else awkward_dir
    with setting(spark, SLICE_ROWS_SETTING, rows_per_slice):
        retained_ids = {
            row.node_id for row in track_simplification(spark, data_dir).collect()
        }
    douglas_peucker_count = 0
    for track in read_located_tracks(data_dir).values():
        required = [
            i
            for i, point in enumerate(track)
            if point["type"] or i in (0, len(track) - 1)
        ]
        retained = [i for i, point in enumerate(track) if point["id"] in retained_ids]
        assert set(required) <= set(retained)
        for a, b in pairwise(retained):
            assert all(
                distance_to_segment(point, track[a], track[b]) <= 0.0005
                for point in track[a + 1 : b]
            )
        douglas_peucker_count += len(required)
        for a, b in pairwise(required):
            douglas_peucker_count += count_simplified_interior_points(track[a : b + 1])
    assert len(retained_ids) <= 1.05 * douglas_peucker_count


def expected_places(points):
    neighbors = {
        a: [b for b in points if meters(points[a], points[b]) <= 30] for a in points
    }
    core = {visit for visit in points if len(neighbors[visit]) >= 4}
    clusters = find_connected_components(
        (a, b) for a in core for b in neighbors[a] if b in core
    )
    cluster_ids = {visit: min(cluster) for cluster in clusters for visit in cluster}
    labels = {
        a: min((cluster_ids[b] for b in neighbors[a] if b in core), default=None)
        for a in points
    }
    sizes = Counter(label for label in labels.values() if label)
    return sorted(
        (visit, visit in core, label, sizes.get(label))
        for visit, label in labels.items()
    )


def test_place_clusters_match_brute_force_dbscan(spark, tmp_path):
    rng = random.Random(3)

    def translate(lon, lat, east, north):
        lon += east / METERS_PER_DEGREE / math.cos(math.radians(lat))
        return (lon + 180) % 360 - 180, lat + north / METERS_PER_DEGREE

    positions = [
        translate(-80, 26, rng.uniform(0, 400), rng.uniform(0, 400)) for _ in range(200)
    ]
    positions += [
        translate(180, -17, rng.gauss(0, 20), rng.gauss(0, 20)) for _ in range(30)
    ]
    positions += [(lon, 89.9999) for lon in (-170.0, -60.0, 0.0, 90.0)] + [
        (5.0, 5.0)
    ] * 4
    # Two pairs of dense diagonal lines, spaced just inside and just outside the 30 m radius.
    for lon, gap in ((20, 29.9), (21, 30.1)):
        for offset in (0, gap / math.sqrt(2)):
            steps = [rng.uniform(0, 25) for _ in range(150)]
            positions += [
                translate(lon, 40, step + offset, step - offset) for step in steps
            ]
    nodes = [
        node(n, f"v{n}", *position, type="start")
        for n, position in enumerate(positions)
    ]
    ignored = [
        node(-1, "v0", 1.0, 1.0, type="start"),
        node(5000, "v1", 0.0, 0.0, type="start"),
    ]
    ignored += [
        node(5001, "v2", None, 1.0, type="start"),
        node(5002, "unmarked", 5.0, 5.0),
    ]

    data_dir = write_tables(tmp_path, visit_path_nodes=nodes + ignored)
    actual = sorted(visit_place_clusters(spark, data_dir).collect())
    assert actual == expected_places({point["visit_id"]: point for point in nodes})
