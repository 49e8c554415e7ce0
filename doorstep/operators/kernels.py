"""Kernels for sequential logic that SQL cannot express. Each processes a bounded slice of rows."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vectorized exit-search iterations to run over all points before searching per anchor.
_SHARED_STRIDES = 6
_OUTLINE_CORNERS = 16
# Larger than any floating-point error in a position or path length.
_TOLERANCE_METERS = 1e-3


def map_whole_groups(kernel: Callable[[pa.Table], pa.Table]) -> Callable:
    """Wrap ``kernel`` for ``mapInArrow`` so that each call receives one or more complete groups.

    Rows must be sorted by group, with ``starts`` true on the first row of each group.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            starts = np.flatnonzero(batch["starts"].to_numpy(zero_copy_only=False))
            if len(starts) and (buffer or starts[-1]):
                yield from kernel(
                    pa.Table.from_batches([*buffer, batch[: starts[-1]]])
                ).to_batches()
                buffer, batch = [], batch[starts[-1] :]
            buffer.append(batch)
        if buffer:
            yield from kernel(pa.Table.from_batches(buffer)).to_batches()

    return process_batches


def cut_into_runs(points: pa.Table, reach: float) -> pa.Table:
    """Collapse each run into its first row, summing ``points`` and keeping the last ``until``.

    A row whose ``place`` is farther than ``reach`` from the current anchor starts a new run and is
    flagged ``is_anchor``. A group's last row may already be flagged. Each group's initial anchor
    is the ``inherited_place`` of its first row, unless that is null.
    """
    starts = points["starts"].to_numpy()
    finder = _RadiusExitFinder(_to_xyz_matrix(points["place"]), starts, reach)
    initial_anchors = _to_xyz_matrix(points["inherited_place"].filter(starts))
    anchors = []
    for (start, end), origin in zip(pairwise(finder.borders), initial_anchors):
        idx = start if np.isnan(origin[0]) else finder.first_beyond(origin, start, end)
        anchors += finder.anchors_from(idx, end)

    is_anchor = points["is_anchor"].to_numpy().copy()
    is_anchor[anchors] = True
    run_starts = np.flatnonzero(is_anchor | starts)
    return _collapse_rows(points, run_starts, is_anchor[run_starts])


def map_entrances(points: pa.Table, reach: float, columns: Sequence[str]) -> pa.Table:
    """Reduce each group to its candidate anchors, merging other points into the preceding one.

    In a slice of a path (``is_slice``), the incoming run is unknown. Each entrance, a point where
    that run could end, gets an ``anchor``: the ``columns`` of the resulting last anchor in the
    slice. Later points are flagged ``is_anchor`` if they are anchors regardless of the entrance,
    and ``is_closed`` if their whole run is also known. In an unsliced path, both are always true.
    """
    starts = points["starts"].to_numpy()
    is_slice = points["is_slice"].to_numpy()
    finder = _RadiusExitFinder(_to_xyz_matrix(points["place"]), starts, reach)
    candidates = []
    is_anchor = ~is_slice
    final_anchors = np.full(len(points), -1)
    for start, end in pairwise(finder.borders):
        if not is_slice[start]:
            candidates += finder.anchors_from(start, end)
            continue
        entrances = (
            start + _find_exit_candidates(finder.places[start:end], reach)
        ).tolist()
        last_anchor, merge_points = {}, []
        for entrance in entrances:
            chain = [entrance]
            while (
                chain[-1] not in last_anchor
                and (idx := finder.exit_of(chain[-1], end)) < end
            ):
                chain.append(idx)
            merge_points.append(chain[-1] if chain[-1] in last_anchor else end)
            last_anchor |= dict.fromkeys(chain, last_anchor.get(chain[-1], chain[-1]))
            final_anchors[entrance] = last_anchor[entrance]
        candidates += sorted(last_anchor)
        # If the incoming run must end in this slice, anchors are certain once all chains merge.
        if _exceeds_diameter(finder.places[entrances[-1]], finder.places[start], reach):
            is_anchor[max(merge_points[1:]) + 1 : end] = True

    indices = np.array(candidates)
    is_last_in_slice = is_slice[indices] & np.roll(starts[indices], -1)
    anchor_indices = pa.array(final_anchors[indices], mask=final_anchors[indices] < 0)
    return (
        _collapse_rows(points, indices, is_anchor[indices])
        .append_column("is_closed", pa.array(is_anchor[indices] & ~is_last_in_slice))
        .append_column(
            "anchor", points.select(columns).to_struct_array().take(anchor_indices)
        )
    )


def compose_entrances(maps: pa.Table, reach: float) -> pa.Table:
    """Compose each group's two consecutive entrance maps. ``is_earlier`` marks the first map."""
    finder = _RadiusExitFinder(
        _to_xyz_matrix(maps["place"]), maps["starts"].to_numpy(), reach
    )
    anchors = _to_xyz_matrix(maps["anchor_place"])
    is_earlier = maps["is_earlier"].to_numpy()
    entrances = []
    final_anchors = np.arange(len(maps))
    for start, end in pairwise(finder.borders):
        mid = start + is_earlier[start:end].sum()
        cursors = np.full(mid - start, mid)
        ends = np.full(mid - start, end)
        exits, _ = finder.advance(anchors[start:mid], cursors, ends, strides=end - mid)
        final_anchors[start:mid][exits < end] = exits[exits < end]
        entrances.append(start + _find_exit_candidates(finder.places[start:end], reach))
    indices = np.concatenate(entrances)
    return _with_anchors(maps, indices, final_anchors[indices])


class _RadiusExitFinder:
    """Finds the first position outside an anchor's radius in groups of consecutive positions."""

    def __init__(self, positions: np.ndarray, starts: np.ndarray, reach: float):
        self.places, self._reach = positions, reach
        self.borders = [*np.flatnonzero(starts).tolist(), len(positions)]
        # A step longer than the diameter ends any run, so clip it to preserve precision.
        steps = _distance(positions, np.roll(positions, 1, axis=0)).clip(max=3 * reach)
        self._travelled = np.cumsum(steps)
        ends = np.repeat(self.borders[1:], np.diff(self.borders))
        next_indices = np.arange(1, len(positions) + 1)
        self._exits, self._is_open = self.advance(
            positions, next_indices, ends, _SHARED_STRIDES
        )

    def anchors_from(self, idx: int, end: int) -> Iterator[int]:
        while idx < end:
            yield idx
            idx = self.exit_of(idx, end)

    def exit_of(self, anchor: int, end: int) -> int:
        idx = int(self._exits[anchor])
        return (
            self.first_beyond(self.places[anchor], idx, end)
            if self._is_open[anchor]
            else idx
        )

    def first_beyond(self, origin: np.ndarray, idx: int, end: int) -> int:
        """Return the first index outside the radius, or ``end``, scanning in doubling blocks."""
        size = 64
        while idx < end:
            is_outside = (
                _distance(self.places[idx : min(idx + size, end)], origin) > self._reach
            )
            if is_outside.any():
                return idx + int(is_outside.argmax())
            idx, size = idx + size, 2 * size
        return end

    def advance(
        self, origins: np.ndarray, cursors: np.ndarray, ends: np.ndarray, strides: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized exit search, returning the cursors and a mask of unfinished searches.

        Each iteration uses cumulative path length to skip positions that must be within the radius.
        """
        is_active = cursors < ends
        for _ in range(strides):
            if not len(active := np.flatnonzero(is_active)):
                break
            idx = cursors[active]
            margin = self._reach - _distance(self.places[idx], origins[active])
            next_idx = np.searchsorted(
                self._travelled, self._travelled[idx] + margin - _TOLERANCE_METERS
            )
            cursors[active] = np.where(
                margin < 0, idx, next_idx.clip(idx + 1, ends[active])
            )
            is_active[active] = (margin >= 0) & (cursors[active] < ends[active])
        return cursors, is_active


def _find_exit_candidates(positions: np.ndarray, reach: float) -> np.ndarray:
    """Return the indices of positions that could be the first outside an unknown anchor's radius.

    There are few unless the path drifts slowly. No ball contains two positions more than a diameter
    apart, and a ball that contains a set of positions also contains their duplicates and their
    convex hull on the earth's surface.
    """
    is_far = _exceeds_diameter(positions, positions[0], reach)
    nearby = positions[: is_far.argmax()] if is_far.any() else positions
    is_candidate = np.zeros(len(nearby), bool)
    is_candidate[np.unique(nearby, axis=0, return_index=True)[1]] = True

    # Use a gnomonic projection centred on the first position so great-circle arcs are straight.
    basis = np.linalg.svd(nearby[:1])[2][1:].T
    projected = (
        (nearby @ basis @ [1, 1j]) * (nearby[0] @ nearby[0]) / (nearby @ nearby[0])
    )
    directions = np.exp(-2j * np.pi * np.arange(_OUTLINE_CORNERS) / _OUTLINE_CORNERS)
    for n in (1 << power for power in range(2, len(nearby).bit_length())):
        hull = projected[np.outer(projected[:n], directions).real.argmax(axis=0)]
        edges = np.roll(hull, -1) - hull
        hull, edges = hull[edges != 0], edges[edges != 0]
        if len(edges) > 2:
            depth = ((projected[n : 2 * n, None] - hull) * abs(edges) / edges).imag.min(
                axis=1
            )
            is_candidate[n : 2 * n] &= depth < _TOLERANCE_METERS
    return np.flatnonzero(np.append(is_candidate, is_far.any()))


def _exceeds_diameter(a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
    return _distance(a, b) > 2 * reach + _TOLERANCE_METERS


def _collapse_rows(
    table: pa.Table, indices: np.ndarray, is_anchor: np.ndarray
) -> pa.Table:
    """Collapse the ranges starting at ``indices``, summing ``points`` and keeping the last ``until``."""
    aggregates = {
        "points": np.add.reduceat(table["points"].to_numpy(), indices),
        "until": table["until"].take(np.append(indices[1:], len(table)) - 1),
        "is_anchor": is_anchor,
    }
    columns = dict(zip(table.column_names, table.take(indices).columns))
    return pa.table(columns | aggregates, schema=table.schema)


def _with_anchors(
    table: pa.Table, indices: Sequence[int], anchors: Sequence[int]
) -> pa.Table:
    index_overrides = {"anchor": anchors, "anchor_place": anchors}
    columns = [
        table[name].take(index_overrides.get(name, indices))
        for name in table.column_names
    ]
    return pa.table(columns, schema=table.schema)


def _to_xyz_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert (x, y, z) structs to an n-by-3 matrix. Null structs become NaN."""
    return np.column_stack([pc.struct_field(column, axis).to_numpy() for axis in "xyz"])


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x, y, z = (a - b).T
    return np.sqrt(x * x + y * y + z * z)


def douglas_peucker(points: pa.Table, tolerance: float) -> pa.Table:
    """Simplify each group's (``lon``, ``lat``) polyline, keeping endpoints and ``required`` points.

    All segments in the batch are split together, one recursion level per iteration.
    """
    coords = np.stack([points["lon"].to_numpy(), points["lat"].to_numpy()])
    starts = points["starts"].to_numpy()
    keep_mask = points["required"].to_numpy() | starts | np.roll(starts, -1)
    endpoints, inner = np.flatnonzero(keep_mask), np.flatnonzero(~keep_mask)
    next_endpoint = np.searchsorted(endpoints, inner)
    left, right = endpoints[next_endpoint - 1], endpoints[next_endpoint]
    while len(inner):
        dist_sq = squared_segment_distance(
            *(coords.take(idx, axis=1) for idx in (inner, left, right))
        )
        is_segment_start = np.diff(left, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment = np.cumsum(is_segment_start) - 1
        max_dist_sq = np.maximum.reduceat(dist_sq, segment_starts)[segment]
        rank = np.where(
            dist_sq == max_dist_sq,
            np.abs(centrality_tie_breaker(inner, left, right)),
            np.inf,
        )
        split = inner[rank == np.minimum.reduceat(rank, segment_starts)[segment]][
            segment
        ]

        needs_split = max_dist_sq > tolerance * tolerance
        keep_mask[split[needs_split]] = True
        left, right = np.where(inner > split, split, left), np.where(
            inner < split, split, right
        )
        inner, left, right = (
            idx[needs_split & (inner != split)] for idx in (inner, left, right)
        )
    return points.filter(keep_mask)


def squared_segment_distance(point, start, end, greatest=np.maximum, least=np.minimum):
    """Return the squared point-to-segment distance, given (x, y) pairs of arrays or columns.

    Uses only basic arithmetic so that NumPy and Spark produce bit-identical results.
    """
    dx = end[0] - start[0]
    dy = end[1] - start[1]
    px = point[0] - start[0]
    py = point[1] - start[1]
    len_sq = dx * dx + dy * dy
    t = least(greatest(px * dx + py * dy, len_sq * 0), len_sq) / (
        len_sq + sys.float_info.min
    )
    x, y = px - t * dx, py - t * dy
    return x * x + y * y


def centrality_tie_breaker(index, left, right):
    """Return a scaled offset from the middle index to break distance ties. The +1 avoids new ties."""
    return 4 * index - 2 * (left + right) + 1
