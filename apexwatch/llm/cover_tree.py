"""Cover trees over a bounded-size block of unit vectors, with dual-tree traversal to find nearby pairs.

The metric is angular distance. A node at level ``k`` covers points within ``pi / 2**k`` of its centre, which is also
the centre of its first child (Beygelzimer et al., "Cover trees for nearest neighbor", 2006). With the points in
depth-first order, a tree can therefore be encoded as one integer per point: the level at which it becomes a centre.
"""

from collections.abc import Iterator

import numpy as np

# Beyond this depth, every point is its own leaf node.
MAX_LEVEL = 12

# Tolerance in radians added to every bound, well above floating-point rounding error.
EPSILON = 1e-6

# Approximate cost of visiting a node pair, measured in dot products between points.
_VISIT_COST = 4096

# Maximum number of rows of a pairwise distance matrix held in memory at once.
_BATCH_SIZE = 256


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def angle(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def build_cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree. Return point indices in depth-first order and the level at which each becomes a centre."""
    order = np.arange(len(points))
    levels = np.full(len(points), MAX_LEVEL + 1)
    levels[0] = 0
    stack = [(0, len(points), 1)]
    while stack:
        start, stop, level = stack.pop()
        members = order[start:stop].copy()
        block = points[members]
        uncovered = np.ones(len(members), bool)
        min_cosine = np.cos(np.pi / 2**level)
        for centre in range(len(members)):
            if uncovered[centre]:
                within_radius = block[centre:] @ block[centre] >= min_cosine
                covered = centre + np.flatnonzero(within_radius & uncovered[centre:])
                uncovered[covered] = False
                order[start : start + len(covered)], levels[start] = members[
                    covered
                ], min(levels[start], level)
                if len(covered) > 1 and level < MAX_LEVEL:
                    stack.append((start, start + len(covered), level + 1))
                start += len(covered)
    return order, levels


class CoverTrees:
    """One tree, or two concatenated trees, in depth-first order. Points may represent balls of radius ``extents``."""

    def __init__(
        self, points: np.ndarray, levels: np.ndarray, extents: np.ndarray | float = 0.0
    ):
        self.points = points
        self.bounds, self.radii = [], []
        for level in range(levels.max() + 1):
            starts = np.flatnonzero(levels <= level)
            centres = starts[np.cumsum(levels <= level) - 1]
            centre_distances = (
                angle(np.einsum("ij,ij->i", points, points[centres])) + extents
            )
            self.bounds.append(np.append(starts, len(points)))
            self.radii.append(np.maximum.reduceat(centre_distances, starts) + EPSILON)

    def close_ranges(self, max_angle: float) -> Iterator[tuple[slice, slice, bool]]:
        """Yield slices of the first and last trees that cover every point pair within ``max_angle`` exactly once.

        The flag is True when all pairs are known to be within ``max_angle``; such slices are identical or disjoint.
        Otherwise the slices may overlap, and only pairs whose left index is less than their right index count.
        """
        stack = [(0, 0, len(self.radii[0]) - 1)]
        while stack:
            level, i, j = stack.pop()
            bounds = self.bounds[level]
            radii = self.radii[level]
            left = slice(*bounds[i : i + 2])
            right = slice(*bounds[j : j + 2])
            if (
                angle(self.points[left.start] @ self.points[right.start])
                + radii[i]
                + radii[j]
                <= max_angle
            ):
                yield left, right, True
            elif (
                child_pairs := self._close_children(level + 1, left, right, max_angle)
            ) is not None:
                stack.extend((level + 1, *pair) for pair in child_pairs)
            else:
                for start in range(left.start, left.stop, _BATCH_SIZE):
                    yield slice(start, min(start + _BATCH_SIZE, left.stop)), slice(
                        max(start, right.start), right.stop
                    ), False

    def _close_children(
        self, level: int, left: slice, right: slice, max_angle: float
    ) -> list[tuple[int, int]] | None:
        """Return the child pairs that cannot be pruned by radius, or None if brute-force comparison is cheaper."""
        max_pairs = (left.stop - left.start) * (right.stop - right.start) // _VISIT_COST
        if level == len(self.bounds) or not max_pairs:
            return None
        bounds = self.bounds[level]
        radii = self.radii[level]
        left_ids, right_ids = (
            np.arange(*np.searchsorted(bounds, [side.start, side.stop]))
            for side in (left, right)
        )
        right_centres = self.points[bounds[right_ids]].T
        max_right_radius = radii[right_ids].max()
        pairs = []
        for batch in np.split(left_ids, range(_BATCH_SIZE, len(left_ids), _BATCH_SIZE)):
            cosines = self.points[bounds[batch]] @ right_centres
            min_cosines = (
                np.cos(np.minimum(radii[batch] + max_right_radius + max_angle, np.pi))
                - EPSILON
            )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= min_cosines[:, None]), len(right_ids)
            )
            i, j = batch[rows], right_ids[columns]
            is_candidate = (i <= j) & (
                angle(cosines[rows, columns]) <= radii[i] + radii[j] + max_angle
            )
            if len(pairs) + np.count_nonzero(is_candidate) > max_pairs:
                return None
            pairs.extend(zip(i[is_candidate], j[is_candidate], strict=True))
        return pairs

    def pairs_in(
        self, left: slice, right: slice, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return indices and cosine similarities of the pairs ``i < j`` across two slices that meet ``min_cosine``."""
        cosines = self.points[left] @ self.points[right].T
        rows, columns = np.divmod(
            np.flatnonzero(cosines >= min_cosine), cosines.shape[1]
        )
        upper_triangle = rows + left.start < columns + right.start
        rows = rows[upper_triangle]
        columns = columns[upper_triangle]
        return rows + left.start, columns + right.start, cosines[rows, columns]
