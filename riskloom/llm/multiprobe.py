"""Per-shard multi-probe LSH with Gaussian projections (Datar et al. 2004, Lv et al. 2007).

In each hash table, a vector's bucket is given by its slot along several random projections. A
neighbour outside the query's bucket has most likely crossed the slot boundaries closest to the
query. Each query also probes those buckets, most likely first, so fewer tables are needed.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from riskloom.llm.words import expand_ranges

_QUERIES_PER_STEP = 128
_NUM_TRIALS = 20_000


@dataclass(frozen=True)
class LshParams:
    """LSH parameters: the number of ``tables``, and the ``projections`` and ``probes`` per table."""

    tables: int = 32
    projections: int = 16
    probes: int = 64
    seed: int = 0

    @cached_property
    def perturbations(self) -> np.ndarray:
        """A 0/1 matrix of the slot boundaries each probe crosses, ranked by distance to the query.

        Probes are sorted by expected squared distance from the query, and therefore by decreasing
        success probability. The first probe is the query's own bucket.
        """
        num_projections = self.projections
        ranks = np.arange(1, num_projections + 1)
        near_costs = (
            ranks * (ranks + 1) / (4 * (num_projections + 1) * (num_projections + 2))
        )
        costs = np.concatenate(
            [near_costs, (1 - ranks / (num_projections + 1) + near_costs)[::-1]]
        )
        perturbation_sets, heap = [[]], [(costs[0], [0])]
        while heap and len(perturbation_sets) < self.probes:
            _, boundaries = heapq.heappop(heap)
            if not any(
                2 * num_projections - 1 - boundary in boundaries
                for boundary in boundaries
            ):
                perturbation_sets.append(boundaries)
            if (next_boundary := boundaries[-1] + 1) < 2 * num_projections:
                for successor in (
                    [*boundaries[:-1], next_boundary],
                    [*boundaries, next_boundary],
                ):
                    heapq.heappush(heap, (costs[successor].sum(), successor))
        matrix = np.zeros((len(perturbation_sets), 2 * num_projections), np.int64)
        for row, boundaries in zip(matrix, perturbation_sets):
            row[boundaries] = 1
        return matrix

    @cached_property
    def _mixers(self) -> np.ndarray:
        """Random hash coefficients for bucket keys.

        A key is the dot product of these with the slot indices, so a probe only adds an offset.
        """
        return np.random.default_rng(self.seed).integers(
            -(2**63), 2**63, self.projections
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.floor(positions).clip(-(2.0**62), 2.0**62).astype(np.int64)
            @ self._mixers
        )

    def _probe_keys(self, positions: np.ndarray) -> np.ndarray:
        slot_offsets = positions - np.floor(positions)
        boundary_order = np.argsort(np.hstack([slot_offsets, 1 - slot_offsets]), axis=1)
        key_deltas = np.concatenate([-self._mixers, self._mixers])[boundary_order]
        return self._keys(positions)[:, None] + key_deltas @ self.perturbations.T

    def width_for(self, distances: np.ndarray, recall: float) -> float:
        """Estimate the smallest slot width that achieves ``recall`` for neighbours at ``distances``.

        For any data, the projected difference of two vectors is normally distributed with standard
        deviation equal to their distance. The collision probability therefore depends only on the
        ratio of distance to width.
        """
        distances = distances[(distances > 0) & np.isfinite(distances)]
        if not len(distances):
            return 1.0
        rng = np.random.default_rng(self.seed)
        queries = rng.random((_NUM_TRIALS, self.projections))
        noise = rng.standard_normal(queries.shape)
        probe_keys = self._probe_keys(queries)
        ratios = np.geomspace(0.01, 2.0, 40)
        hit_rates = [
            (probe_keys == self._keys(queries + r * noise)[:, None]).any(1).mean()
            for r in ratios
        ]
        recalls = 1 - (1 - np.array(hit_rates)) ** self.tables
        low = distances.min() / ratios[-1]
        high = distances.max() / ratios[0]
        while high > 1.01 * low:
            width = np.sqrt(low) * np.sqrt(high)
            meets_recall = (
                np.interp(distances / width, ratios, recalls).mean() >= recall
            )
            low, high = (low, width) if meets_recall else (width, high)
        return float(high)

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray, width: float
    ) -> Iterator[np.ndarray]:
        """Index ``vectors`` and yield each query's candidate indices, deduplicated across tables."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, vectors.shape[1], self.projections)
        directions = rng.standard_normal(shape) / width
        shifts = rng.random((self.tables, self.projections))
        keys = np.array(
            [self._keys(vectors @ a + b) for a, b in zip(directions, shifts)]
        )
        sorted_indices = keys.argsort(axis=1).ravel()
        keys.sort(axis=1)
        for offset in range(0, len(queries), _QUERIES_PER_STEP):
            batch = queries[offset : offset + _QUERIES_PER_STEP]
            starts = []
            ends = []
            for table, table_keys in enumerate(keys):
                probe_keys = self._probe_keys(batch @ directions[table] + shifts[table])
                starts.append(
                    table * len(vectors) + table_keys.searchsorted(probe_keys, "left")
                )
                ends.append(
                    table * len(vectors) + table_keys.searchsorted(probe_keys, "right")
                )
            for start, end in zip(np.hstack(starts), np.hstack(ends)):
                is_candidate = np.zeros(len(vectors), np.bool_)
                is_candidate[sorted_indices[expand_ranges(start, end - start)[1]]] = (
                    True
                )
                yield np.flatnonzero(is_candidate)
