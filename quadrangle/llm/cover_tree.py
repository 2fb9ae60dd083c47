"""Cover trees of unit vectors, and a dual-tree traversal that finds all similar pairs between two trees.

Each level partitions the points into nodes. A node's first point is its centre, all of its points lie within the
level's radius of that centre, and sibling centres are more than that radius apart. The radius halves at each level,
and a centre remains a centre on all lower levels (Beygelzimer, Kakade and Langford, "Cover Trees for Nearest
Neighbor", 2006). A tree is stored as its points in depth-first order, along with each point's depth: the first level
at which it is a centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quadrangle.llm.shingles import ragged_range

# Safety margin for rounding error in distance bounds, so borderline pairs always reach the direct cosine check.
MARGIN = 1e-6

_LEAF_LEVEL = 7
_ROUNDING_TOLERANCE = 1e-15
_ROWS_PER_BATCH = 128
_PAIRS_PER_BATCH = 1 << 14
_WIDE_FAN_OUT = 64


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class Level(NamedTuple):
    """One tree level. Node ``i`` holds points ``bounds[i]:bounds[i + 1]`` and has covering radius ``radii[i]``."""

    bounds: np.ndarray
    radii: np.ndarray


def _build_level(points: np.ndarray, depths: np.ndarray, depth: int) -> Level:
    is_centre = depths <= depth
    starts = np.flatnonzero(is_centre)
    non_centres = np.flatnonzero(~is_centre)
    nodes = np.cumsum(is_centre)[non_centres] - 1
    radii = np.zeros(len(starts))
    np.maximum.at(
        radii,
        nodes,
        np.linalg.norm(points[non_centres] - points[starts[nodes]], axis=1),
    )
    return Level(np.append(starts, len(points)), radii)


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre within ``radius``. Centres are over ``radius`` apart and include the first point."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    unassigned = np.arange(len(points))
    while len(unassigned):
        candidates = points[:_ROWS_PER_BATCH]
        centres = np.flatnonzero(
            ~np.tril(candidates @ candidates.T >= min_cosine, -1).any(axis=1)
        )
        cosines = points @ points[centres].T
        cosines[centres, np.arange(len(centres))] = np.inf
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[unassigned[is_covered]] = unassigned[
            centres[cosines[is_covered].argmax(axis=1)]
        ]
        points = points[~is_covered]
        unassigned = unassigned[~is_covered]
    return assignments


def build_tree_layout(
    points: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of the points in a cover tree, and their depths in that order.

    The level radii start at twice the chord distance for ``threshold``.
    """
    order = np.arange(len(points))
    depths = np.full(len(points), _LEAF_LEVEL, np.int8)
    depths[0] = 0
    for depth in range(1, _LEAF_LEVEL):
        radius = math.ldexp(chord_distance(threshold), 2 - depth)
        parents = _build_level(points[order], depths, depth - 1)
        for parent in np.flatnonzero(parents.radii > radius):
            start, end = parents.bounds[parent : parent + 2]
            assignments = _assign_centres(points[order[start:end]], radius)
            child_order = np.lexsort(
                (assignments != np.arange(end - start), assignments)
            )
            order[start:end] = order[start:end][child_order]
            depths[start + 1 + np.flatnonzero(np.diff(assignments[child_order]))] = (
                depth
            )
    return order, depths


class CoverTree:
    """A cover tree over points with the order and depths returned by :func:`build_tree_layout`."""

    def __init__(self, points: np.ndarray, depths: np.ndarray) -> None:
        self.points = points
        self.levels = [
            _build_level(points, depths, depth) for depth in range(_LEAF_LEVEL + 1)
        ]
        self.children = [
            lower.bounds.searchsorted(upper.bounds)
            for upper, lower in zip(self.levels, self.levels[1:])
        ]

    def balls(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres and covering radii of ``nodes`` at the given depth."""
        level = self.levels[depth]
        return self.points[level.bounds[nodes]], level.radii[nodes]

    def ranges(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the point ranges of ``nodes`` as two rows: start offsets and end offsets."""
        return self.levels[depth].bounds[np.stack((nodes, nodes + 1))]


def _find_nearby_ball_pairs(
    left: tuple, right: tuple, distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the left and right balls that are within ``distance`` of each other.

    After padding each radius by half of ``distance``, balls with centres a and b and radii r and s intersect if
    a.b + rs + r^2/2 + s^2/2 >= 1, which can be evaluated as a single matrix product.
    """
    (a, r), (b, s) = (
        (centres, radii + distance / 2) for centres, radii in (left, right)
    )
    rows = np.column_stack((a, r, r**2 / 2, r**0))
    columns = np.column_stack((b, s, s**0, s**2 / 2)).T
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        left_idx, right_idx = np.divmod(
            np.flatnonzero(rows[start : start + _ROWS_PER_BATCH] @ columns >= 1), len(b)
        )
        for offset in range(0, len(left_idx), _PAIRS_PER_BATCH):
            yield start + left_idx[offset : offset + _PAIRS_PER_BATCH], right_idx[
                offset : offset + _PAIRS_PER_BATCH
            ]


def find_similar_ranges(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield left and right point ranges whose cross pairs all have a cosine similarity of at least ``threshold``.

    Each matching pair is covered exactly once. A node pair is pruned if its covering radii rule out any match, and
    is emitted whole if they guarantee that all pairs match, so dense clusters are never expanded into single pairs.
    """
    max_distance = chord_distance(threshold)

    def iter_child_pairs(
        depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_starts = left.children[depth][left_nodes]
        right_starts = right.children[depth][right_nodes]
        left_counts = left.children[depth][left_nodes + 1] - left_starts
        right_counts = right.children[depth][right_nodes + 1] - right_starts
        fan_outs = left_counts * right_counts
        for pair in np.flatnonzero(fan_outs > _WIDE_FAN_OUT):
            rows, columns = left_starts[pair] + np.arange(
                left_counts[pair]
            ), right_starts[pair] + np.arange(right_counts[pair])
            balls = left.balls(depth + 1, rows), right.balls(depth + 1, columns)
            yield from (
                (rows[row], columns[column])
                for row, column in _find_nearby_ball_pairs(
                    *balls, max_distance + MARGIN
                )
            )
        narrow_pairs = np.flatnonzero(fan_outs <= _WIDE_FAN_OUT)
        for pairs in np.split(
            narrow_pairs,
            np.flatnonzero(
                np.diff(np.cumsum(fan_outs[narrow_pairs]) // _PAIRS_PER_BATCH)
            )
            + 1,
        ):
            if len(parent_pairs := np.repeat(pairs, fan_outs[pairs])):
                row, column = np.divmod(
                    ragged_range(0, fan_outs[pairs]), right_counts[parent_pairs]
                )
                yield left_starts[parent_pairs] + row, right_starts[
                    parent_pairs
                ] + column

    def traverse(
        depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (a, r), (b, s) = left.balls(depth, left_nodes), right.balls(depth, right_nodes)
        cosines = np.einsum("ij,ij->i", a, b)
        is_match = (
            cosines >= threshold - _ROUNDING_TOLERANCE
            if depth == _LEAF_LEVEL
            else chord_distance(cosines) + r + s <= max_distance - MARGIN
        )
        if is_match.any():
            yield left.ranges(depth, left_nodes[is_match]), right.ranges(
                depth, right_nodes[is_match]
            )
        if (
            depth < _LEAF_LEVEL
            and (
                is_candidate := ~is_match
                & (chord_distance(cosines) - r - s <= max_distance + MARGIN)
            ).any()
        ):
            for children in iter_child_pairs(
                depth, left_nodes[is_candidate], right_nodes[is_candidate]
            ):
                yield from traverse(depth + 1, *children)

    return traverse(0, np.zeros(1, int), np.zeros(1, int))
