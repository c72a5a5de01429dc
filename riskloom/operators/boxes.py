"""A k-d tree of bounding boxes, used to prune nearest-neighbour searches.

Point sets are matrices of shape ``(n_dimensions, n_points)``. All distances are squared.
"""

from dataclasses import dataclass, replace

import numpy as np


def scaled_squared_norm(differences, scales: np.ndarray) -> np.ndarray:
    """Return the sum of the squared, scaled coordinate differences.

    Point and box distances both use this function, so rounding can never make a box appear
    further away than a point inside it.
    """
    return sum(
        (difference / scale) ** 2 for difference, scale in zip(differences, scales)
    )


@dataclass(frozen=True)
class BoxTree:
    """A k-d tree that splits each node along the widest axis of its bounding box.

    A node's children are at indices ``first_half`` and ``first_half + 1``. For a leaf,
    ``first_half`` is -1.
    """

    scales: np.ndarray
    first_half: np.ndarray
    axis: np.ndarray
    border: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, scales: np.ndarray, leaf_size: int
    ) -> tuple["BoxTree", np.ndarray, np.ndarray]:
        """Return the tree, a point order that keeps each node contiguous, and each node's span."""
        order = np.arange(points.shape[1])
        spans, nodes = [(0, len(order))], []
        for start, stop in spans:
            point_idx = order[start:stop]
            node_points = points.take(point_idx, axis=1)
            low = node_points.min(axis=1)
            high = node_points.max(axis=1)
            axis = np.argmax((high - low) / scales)
            if len(point_idx) <= leaf_size or low[axis] == high[axis]:
                nodes.append((-1, 0, 0.0, low, high))
                continue
            coords = node_points[axis]
            threshold = np.partition(coords, len(coords) // 2)[len(coords) // 2]
            if threshold == low[axis]:
                threshold = coords[coords > threshold].min()
            is_left = coords < threshold
            order[start:stop] = np.concatenate(
                [point_idx[is_left], point_idx[~is_left]]
            )
            nodes.append((len(spans), axis, threshold, low, high))
            split_idx = start + np.count_nonzero(is_left)
            spans += [(start, split_idx), (split_idx, stop)]
        columns = (np.ascontiguousarray(np.array(column).T) for column in zip(*nodes))
        return cls(scales, *columns), order, np.array(spans).T

    def refitted(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "BoxTree":
        """Return a copy of the tree with its bounding boxes recomputed from new leaf bounds."""
        lows, highs = self.low.copy(), self.high.copy()
        lows[:, leaves], highs[:, leaves] = low, high
        for node in np.flatnonzero(self.first_half >= 0)[::-1]:
            children = slice(self.first_half[node], self.first_half[node] + 2)
            lows[:, node], highs[:, node] = lows[:, children].min(axis=1), highs[
                :, children
            ].max(axis=1)
        return replace(self, low=lows, high=highs)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point reaches by following the split thresholds."""
        return self._descend(
            points,
            lambda point_idx, nodes: points[self.axis[nodes], point_idx]
            >= self.border[nodes],
        )

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the point index, leaf and distance for every leaf within a point's radius."""
        point_idx = np.arange(points.shape[1])
        nodes = np.zeros(points.shape[1], dtype=np.intp)
        matches = []
        while True:
            distances = self._gaps(points, point_idx, nodes)
            in_range = distances <= radii[point_idx]
            is_leaf = self.first_half[nodes] < 0
            matches.append(
                (
                    point_idx[in_range & is_leaf],
                    nodes[in_range & is_leaf],
                    distances[in_range & is_leaf],
                )
            )
            left_children = self.first_half[nodes[in_range & ~is_leaf]]
            if not len(left_children):
                return tuple(map(np.concatenate, zip(*matches)))
            point_idx = np.tile(point_idx[in_range & ~is_leaf], 2)
            nodes = np.concatenate([left_children, left_children + 1])

    def closest_leaf(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose bounding box is nearest to each point."""

        def is_right_closer(point_idx, nodes):
            left_children = self.first_half[nodes]
            return self._gaps(points, point_idx, left_children + 1) < self._gaps(
                points, point_idx, left_children
            )

        all_idx = np.arange(points.shape[1])
        greedy_leaves = self._descend(points, is_right_closer)
        point_idx, leaves, distances = self.leaves_within(
            points, self._gaps(points, all_idx, greedy_leaves)
        )
        order = np.lexsort((distances, point_idx))
        return leaves[order[np.searchsorted(point_idx[order], all_idx)]]

    def _descend(self, points: np.ndarray, should_go_right) -> np.ndarray:
        nodes = np.zeros(points.shape[1], dtype=np.intp)
        while len(point_idx := np.flatnonzero(self.first_half[nodes] >= 0)):
            nodes[point_idx] = self.first_half[nodes[point_idx]] + should_go_right(
                point_idx, nodes[point_idx]
            )
        return nodes

    def _gaps(
        self, points: np.ndarray, point_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        query_points = points.take(point_idx, axis=1)
        nearest = np.clip(
            query_points, self.low.take(nodes, axis=1), self.high.take(nodes, axis=1)
        )
        return scaled_squared_norm(query_points - nearest, self.scales)
