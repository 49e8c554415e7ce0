"""Trajectory algorithms over ordered (``lon``, ``lat``) points.

Each key is normally processed by one task. Hot keys are split across tasks with identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    when,
)
from pyspark.sql.types import StructType

from doorstep.functions.aggregates import is_true
from doorstep.functions.geo import chord_meters, position_in_space
from doorstep.operators import kernels
from doorstep.operators.timeline import Timeline, following, key_sum, row_number
from doorstep.scratch import materialize, materialize_steps, release, get_rows_per_slice


def simplify_paths(
    timeline: Timeline, points: DataFrame, tolerance: float, required: Column
) -> DataFrame:
    """Simplify each key's path to within ``tolerance`` using Douglas-Peucker.

    Degrees are treated as planar coordinates. Endpoints and ``required`` points are always kept.
    """
    df = timeline.label(points).withColumn("required", is_true(required))
    kernel = partial(kernels.douglas_peucker, tolerance=tolerance)
    simplified = _apply_group_kernel(
        df.filter(~timeline.is_hot), timeline.keys, timeline.order, kernel
    )
    if timeline.is_split:
        steps = partial(
            _simplify_hot_keys, timeline, df.filter(timeline.is_hot), tolerance
        )
        simplified = simplified.unionByName(
            materialize_steps(points.sparkSession, steps), True
        )
    return simplified.select(*points.columns)


def _simplify_hot_keys(
    timeline: Timeline, points: DataFrame, tolerance: float
) -> DataFrame:
    """Split segments at their farthest points, one aggregation per level, until each fits a task."""
    limit = get_rows_per_slice(points.sparkSession)
    row_num = col("number")
    start = col("left.number")
    end = col("right.number")
    vertex = struct("number", "lon", "lat")
    numbered = timeline.scan(points, number=row_number(), total=key_sum(lit(1)))
    points = materialize(numbered.withColumn("path", struct(*timeline.keys)))

    def join_points(segments: DataFrame) -> DataFrame:
        blocks = explode(sequence(floor(start / limit), floor(end / limit)))
        return (
            points.withColumn("block", floor(row_num / limit))
            .join(segments.withColumn("block", blocks), ["path", "block"])
            .filter(row_num.between(start, end))
        )

    coords = [
        (col(f"{prefix}lon"), col(f"{prefix}lat")) for prefix in ("", "left.", "right.")
    ]
    dist_sq = kernels.squared_segment_distance(*coords, greatest, least).alias("offset")
    rank = struct(
        dist_sq,
        -F.abs(kernels.centrality_tie_breaker(row_num, start, end)),
        vertex.alias("at"),
    )
    halves = stack(lit(2), "left", "farthest.at", "farthest.at", "right").alias(
        "left", "right"
    )

    endpoints = points.filter(
        col("required") | (row_num == 1) | (row_num == col("total"))
    )
    segments = timeline.scan(endpoints, right=following(vertex), left=vertex)
    levels = [materialize(segments.select("path", "left", "right"))]
    while not (oversized := levels[-1].filter(end - start > limit)).isEmpty():
        farthest = (
            join_points(oversized)
            .groupBy(*oversized.columns)
            .agg(F.max(rank).alias("farthest"))
        )
        to_split = farthest.filter(col("farthest.offset") > tolerance * tolerance)
        levels.append(materialize(to_split.select("path", halves)))

    segments = reduce(DataFrame.union, levels)
    kernel = partial(kernels.douglas_peucker, tolerance=tolerance)
    simplified = _apply_group_kernel(
        join_points(segments.filter(end - start <= limit)),
        ["path", "left"],
        ["number"],
        kernel,
    )
    vertex_ids = segments.select("path", start.alias("number")).union(
        simplified.select("path", "number")
    )
    return points.join(vertex_ids, ["path", "number"], "left_semi")


def anchored_runs(
    timeline: Timeline,
    points: DataFrame,
    radius_meters: float,
    wanted: Column | None = None,
) -> DataFrame:
    """Split paths into runs of consecutive points within a radius of the run's first point.

    Returns each run's first point (its anchor) with a ``points`` count and ``until``, the last
    point's value in the first order column. ``wanted`` filters the runs before materialization.

    Each point is shuffled and scanned once. For hot keys, only the candidate anchors of runs that
    depend on another slice are reprocessed.
    """
    reach = chord_meters(radius_meters)
    wanted = lit(True) if wanted is None else wanted
    columns = [*points.columns, "points", "until"]
    xyz = _place("lon", "lat")
    split_runs = partial(kernels.cut_into_runs, reach=reach)

    def apply_kernel(
        kernel: Callable, extra_ddl: str = "", **extra_cols: Column
    ) -> DataFrame:
        initial_run = {"points": lit(1).cast("long"), "until": col(timeline.order[0])}
        derived = initial_run | {"place": xyz, "is_anchor": lit(False)} | extra_cols
        keys, order = timeline.groups, timeline.order
        return _apply_group_kernel(
            points, keys, order, kernel, extra_ddl, derived, timeline.spread
        )

    if not timeline.is_split:
        return (
            apply_kernel(split_runs, inherited_place=when(lit(False), xyz))
            .select(columns)
            .filter(wanted)
        )

    map_entrances = partial(kernels.map_entrances, reach=reach, columns=points.columns)
    extra_ddl = f"is_closed boolean, anchor struct<{points.schema.toDDL()}>"
    candidates = apply_kernel(map_entrances, extra_ddl, is_slice=timeline.is_hot).drop(
        "place", "is_slice"
    )
    candidates = materialize(candidates.filter(~col("is_closed") | wanted))

    pending = candidates.filter(~col("is_closed"))
    steps = partial(
        _propagate_anchors, timeline, pending.filter(isnotnull("anchor")), reach
    )
    pending = timeline.attach(
        pending.drop("anchor"), materialize_steps(points.sparkSession, steps)
    )
    positions = {
        "place": xyz,
        "inherited_place": _place("inherited.lon", "inherited.lat"),
    }
    run_anchor = when(col("is_anchor"), struct(*points.columns)).otherwise(
        col("inherited")
    )
    boundary_runs = (
        _apply_group_kernel(
            pending, timeline.groups, timeline.order, split_runs, derived=positions
        )
        .groupBy(run_anchor.alias("anchor"))
        .agg(F.sum("points").alias("points"), F.max("until").alias("until"))
        .select("anchor.*", "points", "until")
    )
    return (
        candidates.filter("is_closed")
        .select(columns)
        .union(boundary_runs.filter(wanted))
    )


def _propagate_anchors(
    timeline: Timeline, entrances: DataFrame, reach: float
) -> DataFrame:
    """Find the active anchor at the start of each slice with a prefix scan in O(log n) passes.

    ``entrances`` maps the few points where a slice's incoming run could end to the resulting last
    anchor in that slice. Each pass composes every map with the preceding one, doubling the number
    of slices it covers, until all maps extend back to the first point of their path.
    """
    slice_col, order = timeline.column, timeline.order
    positions = {
        "place": _place("lon", "lat"),
        "anchor_place": _place("anchor.lon", "anchor.lat"),
    }
    maps = entrances.withColumns(positions).select(
        *timeline.groups, *order, "anchor", *positions
    )

    compose = partial(kernels.compose_entrances, reach=reach)
    for power in range(timeline.most_cuts.bit_length()):
        shifted = maps.withColumns(
            {slice_col: col(slice_col) + 2**power, "is_earlier": lit(True)}
        )
        pairs = maps.withColumn("is_earlier", lit(False)).union(
            timeline.in_slices(shifted)
        )
        composed = _apply_group_kernel(pairs, timeline.groups, order, compose).drop(
            "is_earlier"
        )
        maps, previous_maps = materialize(composed), maps
        if power:
            release(previous_maps)

    final_anchors = maps.groupBy(*timeline.groups).agg(
        min_by("anchor", timeline.position).alias("inherited")
    )
    return timeline.in_slices(final_anchors.withColumn(slice_col, col(slice_col) + 1))


def _place(lon: str, lat: str) -> Column:
    return struct(
        *[value.alias(axis) for axis, value in position_in_space(lon, lat).items()]
    )


def _apply_group_kernel(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Callable,
    extra_ddl: str = "",
    derived: dict[str, Column] | None = None,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a kernel to complete, sorted groups. ``extra_ddl`` declares the columns it appends.

    ``derived`` columns are computed after the shuffle and sort to keep rows narrow. ``partitioner``
    overrides the default repartitioning, for when the session may have too few shuffle partitions.
    """
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    flagged = (
        partitioner(rows) if partitioner else rows.repartition(*keys)
    ).withColumn("starts", is_first)
    ordered = flagged.sortWithinPartitions(*keys, *order).withColumns(derived or {})
    schema = StructType([*ordered.schema, *StructType.fromDDL(f"struct<{extra_ddl}>")])
    return ordered.mapInArrow(kernels.map_whole_groups(kernel), schema).drop("starts")
