"""Cover trees and dual-tree traversal for unit vectors (Beygelzimer, Kakade and Langford, 2006)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgermill.llm.arrays import sizes_to_offsets, members, slice_by_weight

# Rounding error near 0 of distances derived from dot products. Bounds are widened by this much so no pair is missed.
DISTANCE_TOLERANCE = 1e-6
_PAIRS_PER_BATCH = 2**17
_ELEMENTS_PER_BATCH = 2**20
# With at least this many child pairs, pruning with one matrix product is faster than enumerating them.
_LARGE_NODE_PAIRS = 2**12


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """Cover tree over ``points``, rooted at node 0. A node's descendants lie within ``radius`` of its ``centre``.

    The children of node n are ``range(child_bounds[n], child_bounds[n + 1])``. Each point has one leaf.
    With leaves numbered left to right, a node's subtree holds the leaves in ``[start, stop)``.
    """

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child_bounds: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build a tree where children have at most half their parent's radius and centres farther apart than that.

        Levels are nested: a node's first child shares its centre.
        """
        nodes = [
            (int(np.argmax(points @ points.sum(axis=0))), np.arange(len(points)), 0)
        ]
        radii, child_counts = [], []
        while len(radii) < len(nodes):
            centre, descendants, start = nodes[len(radii)]
            radius = (
                chord_distance((points[descendants] @ points[centre]).min())
                if len(descendants) > 1
                else 0.0
            )
            children = (
                list(_greedy_cover(points, centre, descendants, radius / 2))
                if len(descendants) > 1
                else []
            )
            radii.append(radius)
            child_counts.append(len(children))
            for child, covered in children:
                nodes.append((child, covered, start))
                start += len(covered)
        centres, starts, stops = np.array(
            [
                (centre, start, start + len(descendants))
                for centre, descendants, start in nodes
            ]
        ).T
        return cls(
            points,
            centres,
            np.array(radii),
            sizes_to_offsets(child_counts) + 1,
            starts,
            stops,
        )

    def child_counts(self, nodes: np.ndarray) -> np.ndarray:
        return self.child_bounds[nodes + 1] - self.child_bounds[nodes]

    def leaf_order(self) -> np.ndarray:
        """Return the point indices in left-to-right leaf order."""
        leaves = np.flatnonzero(np.diff(self.child_bounds) == 0)
        return self.centre[leaves[np.argsort(self.start[leaves])]]

    def descend(
        self, nodes: np.ndarray, partners: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of the children of ``nodes``, each paired with its parent's entry in ``partners``."""
        for batch in slice_by_weight(self.child_counts(nodes), _PAIRS_PER_BATCH):
            parents, children = members(self.child_bounds, nodes[batch])
            yield children, partners[batch][parents]


def _greedy_cover(
    points: np.ndarray, centre: int, descendants: np.ndarray, radius: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Greedily yield centres and the points they cover, starting at ``centre``. Coincident points become singletons."""
    remaining = np.append(centre, descendants[descendants != centre])
    if radius < DISTANCE_TOLERANCE:
        yield from zip(remaining, remaining[:, None])
        return
    while len(remaining):
        within_radius = (
            points[remaining[: _ELEMENTS_PER_BATCH // len(remaining) + 1]]
            @ points[remaining].T
            >= 1 - radius**2 / 2
        )
        np.fill_diagonal(within_radius, True)
        uncovered = np.ones(len(remaining), bool)
        for i, cover_mask in enumerate(within_radius):
            if uncovered[i]:
                yield remaining[i], remaining[cover_mask & uncovered]
                uncovered &= ~cover_mask
        remaining = remaining[uncovered]


def _cosines(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the dot product of each pair of points, using one matrix product if the pairs are dense enough."""
    in_a = np.bincount(a, minlength=len(left)) > 0
    in_b = np.bincount(b, minlength=len(right)) > 0
    if in_a.sum() * in_b.sum() <= 16 * len(a):
        return (left[in_a] @ right[in_b].T)[
            (np.cumsum(in_a) - 1)[a], (np.cumsum(in_b) - 1)[b]
        ]
    batches = slice_by_weight(np.full(len(a), left.shape[1]), _ELEMENTS_PER_BATCH)
    return np.concatenate(
        [np.einsum("ij,ij->i", left[a[batch]], right[b[batch]]) for batch in batches]
    )


def _candidate_child_pairs(
    left: CoverTree, a: int, right: CoverTree, b: int, max_distance: float
) -> Iterator[tuple]:
    """Yield bounded batches of the child pairs of ``a`` and ``b`` that can't be pruned by their covering radii.

    For unit vectors, |x - y| <= r + s means dot(x, y) + rs + r^2/2 + s^2/2 >= 1, a dot product of augmented vectors.
    """
    rows = np.arange(*left.child_bounds[a : a + 2])
    columns = np.arange(*right.child_bounds[b : b + 2])
    r = left.radius[rows] + max_distance
    s = right.radius[columns]
    x = np.column_stack([left.points[left.centre[rows]], r, r**2 / 2, np.ones_like(r)])
    y = np.column_stack(
        [right.points[right.centre[columns]], s, np.ones_like(s), s**2 / 2]
    )
    for batch in slice_by_weight(np.full(len(x), len(y)), _ELEMENTS_PER_BATCH):
        column_offset = batch.start if left is right and a == b else 0
        flat_indices = np.flatnonzero(x[batch] @ y[column_offset:].T >= 1)
        for start in range(0, len(flat_indices), _PAIRS_PER_BATCH):
            row, column = np.divmod(
                flat_indices[start : start + _PAIRS_PER_BATCH], len(y) - column_offset
            )
            yield rows[batch][row], columns[column_offset:][column]


def _traverse(
    left: CoverTree, right: CoverTree, min_cosine: float, takes_whole: bool
) -> Iterator[tuple]:
    """Yield batches of node pairs whose point pairs all meet ``min_cosine``, with the cosines of their centres.

    A node pair is pruned when its centre distance exceeds the threshold plus both radii. With ``takes_whole``, it is
    accepted without descending when that distance is below the threshold minus both radii. Otherwise the node with the
    larger radius is expanded, or both are if they have many children and their radii rule out early acceptance.
    """
    max_distance = chord_distance(min_cosine)

    def visit(a: np.ndarray, b: np.ndarray) -> Iterator[tuple]:
        if left is right:
            in_order = left.start[a] < right.stop[b]
            a, b = a[in_order], b[in_order]
        cosines = _cosines(left.points, left.centre[a], right.points, right.centre[b])
        radii_a, radii_b = left.radius[a], right.radius[b]
        counts_a = left.child_counts(a)
        counts_b = right.child_counts(b)
        distances = chord_distance(cosines)
        margins = radii_a + radii_b + DISTANCE_TOLERANCE
        accepted = np.where(
            counts_a + counts_b == 0,
            cosines >= min_cosine,
            takes_whole & (distances + margins <= max_distance),
        )
        yield a[accepted], b[accepted], cosines[accepted]

        undecided = ~accepted & (distances - margins <= max_distance)
        expand_both = (
            undecided
            & (counts_a * counts_b >= _LARGE_NODE_PAIRS)
            & (np.minimum(radii_a, radii_b) > max_distance)
        )
        expand_a = (
            undecided
            & ~expand_both
            & (counts_a > 0)
            & ((counts_b == 0) | (radii_a >= radii_b))
        )
        expand_b = undecided & ~expand_both & (counts_b > 0) & ~expand_a
        for node_a, node_b in zip(a[expand_both], b[expand_both]):
            for children in _candidate_child_pairs(
                left, node_a, right, node_b, max_distance + DISTANCE_TOLERANCE
            ):
                yield from visit(*children)
        for children, partners in left.descend(a[expand_a], b[expand_a]):
            yield from visit(children, partners)
        for children, partners in right.descend(b[expand_b], a[expand_b]):
            yield from visit(partners, children)

    return visit(np.zeros(1, np.int64), np.zeros(1, np.int64))


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left indices, right indices, cosines) for point pairs with cosine at least ``min_cosine``.

    The search is exact. In a self-join, each pair of distinct points is yielded once.
    """
    for a, b, cosines in _traverse(left, right, min_cosine, takes_whole=False):
        is_distinct = (a != b) | (left is not right)
        yield left.centre[a[is_distinct]], right.centre[b[is_distinct]], cosines[
            is_distinct
        ]


def find_similar_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield the pairs of :func:`find_similar_pairs` as leaf ranges, so that a tight cluster takes only linear time.

    Each batch has four rows: the start and stop of one leaf range, then those of a range whose leaves are all similar
    to them. The two ranges are either disjoint or identical. A second tree's leaves are numbered after the first's.
    """
    offset = 0 if left is right else len(left.points)
    for a, b, _ in _traverse(left, right, min_cosine, takes_whole=True):
        start_a = left.start[a]
        stop_a = left.stop[a]
        start_b = right.start[b] + offset
        stop_b = right.stop[b] + offset
        start = np.maximum(start_a, start_b)
        stop = np.minimum(stop_a, stop_b)
        before_overlap = [start_a, np.minimum(stop_a, start_b), start_b, stop_b]
        within_overlap = [start, stop, start, stop]
        after_overlap = [start, stop, stop, stop_b]
        ranges = np.hstack([before_overlap, within_overlap, after_overlap])
        yield ranges[:, (ranges[0] < ranges[1]) & (ranges[2] < ranges[3])]
