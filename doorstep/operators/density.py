"""Exact geospatial DBSCAN clustering that avoids pairwise comparisons in dense areas.

Space is divided into a grid of cubes small enough that any two points in a cube are neighbours (Gan
and Tao, 2015). All points in a dense cube are therefore core points of the same cluster. Only the
few points in sparse cubes need a neighbour search, and two dense cubes only need one neighbouring
pair to be linked. A 3D grid needs no special cases at the poles or the antimeridian.
"""

from __future__ import annotations

import itertools
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from doorstep.functions.geo import chord_meters, position_in_space
from doorstep.operators.components import connected_components
from doorstep.scratch import materialize

_AXES = "xyz"
# Just over sqrt(3), so a cube's diagonal fits within the radius and the radius spans under 2 cubes.
_CUBES_PER_RADIUS = 1.74
# The join key is a block of 4 cubes per axis, so a cube's neighbours lie in 2 blocks per axis.
_BLOCK_BITS = 2
# Boxes with at most this many distinct positions are split per position instead of into octants.
_SMALL_BOX_THRESHOLD = 32


def density_clusters(
    points: DataFrame, id_col: str, radius_meters: float, min_points: int
) -> DataFrame:
    """Label points (id, ``lon``, ``lat``) with ``is_core`` and ``cluster``.

    A core point has at least ``min_points`` within the radius, including itself. The cluster id is
    the minimum id of the cluster's core points. Non-core points get the minimum cluster id of their
    core neighbours, or null if they have none.
    """
    reach = chord_meters(radius_meters)
    cube_size = reach / _CUBES_PER_RADIUS
    cube = struct(*[floor(col(axis) / cube_size).alias(axis) for axis in _AXES])
    points = materialize(
        points.withColumns(position_in_space("lon", "lat")).select(
            col(id_col).alias("id"), struct(*_AXES).alias("site"), cube.alias("cube")
        )
    )
    sites = _aggregate_sites(points, min_points)
    neighbours = materialize(_find_sparse_site_neighbours(sites, reach))
    neighbour_counts = neighbours.groupBy("site").agg(
        F.sum("other_weight").alias("neighbours")
    )
    core = materialize(
        sites.join(neighbour_counts, "site", "left")
        .filter(col("is_full") | (col("neighbours") >= min_points))
        .select("site", "cube", "least_id", "is_full")
    )

    other_core = core.select(
        col("site").alias("other_site"), col("cube").alias("other_cube")
    )
    core_neighbours = neighbours.join(other_core, "other_site")
    links = core_neighbours.join(core, "site").select("cube", "other_cube")
    clusters = _assign_cluster_ids(
        core, links.union(_find_cube_links(core.filter("is_full"), reach))
    )

    core_cubes = core.select("site", "cube", lit(True).alias("is_core"))
    neighbour_cubes = core_neighbours.select("site", "other_cube", lit(False))
    labels = materialize(
        core_cubes.union(neighbour_cubes)
        .join(clusters, "cube")
        .groupBy("site")
        .agg(F.max("is_core").alias("is_core"), F.min("cluster").alias("cluster"))
    )
    labelled = points.join(labels, "site", "left").fillna(False, ["is_core"])
    return labelled.select(col("id").alias(id_col), "is_core", "cluster")


def _aggregate_sites(points: DataFrame, min_points: int) -> DataFrame:
    """Deduplicate positions into sites with a point count (``weight``) and a dense-cube flag."""
    cubes = points.groupBy("cube").agg((count("*") >= min_points).alias("is_full"))
    sites = points.groupBy("site", "cube").agg(
        count("*").alias("weight"), F.min("id").alias("least_id")
    )
    return materialize(sites.join(materialize(cubes), "cube"))


def _block(shifts: tuple[int, ...] = (0, 0, 0)) -> Column:
    indices = [
        f"shiftright(cube.{axis} + {n}, {_BLOCK_BITS})"
        for axis, n in zip(_AXES, shifts)
    ]
    return F.expr(f"array({', '.join(indices)})")


def _explode_nearby_blocks() -> Column:
    return explode(array(*map(_block, itertools.product((-2, 2), repeat=3))))


def _is_within_radius(reach: float, offsets: list[Column]) -> Column:
    return reduce(add, [offset * offset for offset in offsets]) <= reach * reach


def _are_neighbours(left: str, right: str, reach: float) -> Column:
    return _is_within_radius(
        reach, [col(left)[axis] - col(right)[axis] for axis in _AXES]
    )


def _find_sparse_site_neighbours(sites: DataFrame, reach: float) -> DataFrame:
    """Find the neighbours of sites in sparse cubes. Each block has a bounded number of these sites."""
    probes = sites.filter(~col("is_full")).select(
        "site", _explode_nearby_blocks().alias("block")
    )
    other_sites = sites.select(
        _block().alias("block"),
        col("site").alias("other_site"),
        col("weight").alias("other_weight"),
    )
    candidates = other_sites.join(probes, "block").drop("block")
    return candidates.filter(_are_neighbours("site", "other_site", reach))


def _find_cube_links(sites: DataFrame, reach: float) -> DataFrame:
    """Return the pairs of cubes connected by at least one pair of neighbouring sites.

    Each cube starts as a single bounding box. A pair of boxes links its cubes if the sample sites
    are neighbours, and is pruned if the bounds are more than ``reach`` apart. Only boxes from
    unresolved cube pairs are split and compared again.
    """
    sites = sites.select("site", "cube", to_json("cube").alias("box"))
    boxes = _compute_bounding_boxes(sites.withColumn("parent", col("box")))
    pairs = (
        boxes.withColumn("block", _explode_nearby_blocks())
        .join(
            _with_other_prefix(boxes.withColumn("block", _block())),
            F.expr("block = other_block"),
        )
        .filter(col("box") < col("other_box"))
    )
    gaps = [
        F.expr(
            f"greatest(low.{axis} - other_high.{axis}, other_low.{axis} - high.{axis}, 0d)"
        )
        for axis in _AXES
    ]
    cube_cols, links = ["cube", "other_cube"], []
    while True:
        linked = _are_neighbours("sample", "other_sample", reach).alias("linked")
        candidates = materialize(
            pairs.filter(_is_within_radius(reach, gaps)).select(
                *cube_cols, "box", "other_box", linked
            )
        )
        links.append(candidates.filter("linked").select(*cube_cols))
        unresolved = candidates.join(links[-1], cube_cols, "left_anti").select(
            col("box").alias("parent"), col("other_box").alias("other_parent")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        to_split = unresolved.select(
            explode(array("parent", "other_parent")).alias("box")
        )
        sites = _split_boxes(sites, boxes.join(to_split, "box", "left_semi"))
        boxes = _compute_bounding_boxes(sites)
        pairs = unresolved.join(boxes, "parent").join(
            _with_other_prefix(boxes), "other_parent"
        )


def _compute_bounding_boxes(sites: DataFrame) -> DataFrame:
    def compute_corner(agg_func) -> Column:
        return struct(*[agg_func(col("site")[axis]).alias(axis) for axis in _AXES])

    return materialize(
        sites.groupBy("box", "parent", "cube").agg(
            compute_corner(F.min).alias("low"),
            compute_corner(F.max).alias("high"),
            min_by("site", F.hash("site")).alias("sample"),
            count("*").alias("size"),
        )
    )


def _split_boxes(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign the sites in ``boxes`` to child boxes: octants, or one per site for small boxes."""
    in_upper_half = [
        f"site.{axis} - low.{axis} > high.{axis} - site.{axis}" for axis in _AXES
    ]
    octant = concat(
        *[F.expr(expr).cast("int").cast("string") for expr in in_upper_half]
    )
    suffix = when(col("size") <= _SMALL_BOX_THRESHOLD, to_json("site")).otherwise(
        octant
    )
    return materialize(
        sites.select("site", "box")
        .join(boxes, "box")
        .select(
            "site",
            "cube",
            col("box").alias("parent"),
            concat("box", suffix).alias("box"),
        )
    )


def _with_other_prefix(boxes: DataFrame) -> DataFrame:
    return boxes.toDF(*[f"other_{name}" for name in boxes.columns])


def _assign_cluster_ids(core_sites: DataFrame, links: DataFrame) -> DataFrame:
    """Label each cube that has core sites with the minimum core id in its connected component."""
    edges = links.select(to_json("cube").alias("a"), to_json("other_cube").alias("b"))
    cubes = materialize(
        core_sites.groupBy("cube")
        .agg(F.min("least_id").alias("least_id"))
        .withColumn("node", to_json("cube"))
        .join(connected_components(edges), "node", "left")
        .select("cube", "least_id", coalesce("component", "node").alias("component"))
    )
    cluster_ids = cubes.groupBy("component").agg(F.min("least_id").alias("cluster"))
    return cubes.join(materialize(cluster_ids), "component").select("cube", "cluster")
