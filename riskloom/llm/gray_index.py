"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order index (Tang et al. 2015).

When sorted by Gray rank, adjacent fingerprints share most of their bits. Each index node stores the
bits common to all fingerprints in its subtree that no ancestor already covers. A search accumulates
the Hamming distance as it descends and prunes a subtree as soon as the distance exceeds the limit.

The top level of the index is a Spark table of shards: contiguous runs of fingerprints with their
common bits. Two shards are paired only if those bits allow a match. Lower levels are built and
searched within tasks. Near-duplicate fingerprints must agree on some of their bit blocks (Manku et
al. 2007), so fingerprints are bucketed by block values and each bucket is indexed separately. This
keeps the number of candidate shard pairs small at any scale.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate, with_columns
from riskloom.llm.tables import MaterializeFn
from riskloom.llm.words import expand_ranges
from riskloom.operators.lookup import with_join_hint

SHARD_ROWS = 32_768
FANOUT = 4

_VISITS_PER_STEP = 1 << 17
_FINGERPRINTS_PER_STEP = 1 << 19


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, materialize: MaterializeFn
) -> DataFrame:
    """Return edges ``(a, b)`` connecting the ``node``s of fingerprints within ``max_distance`` bits.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Each task reduces its
    matching pairs to a spanning forest, so a dense cluster yields about one edge per member.
    """
    shards = materialize(
        _build_shards(
            fingerprints, _build_key_masks(fingerprints.count(), max_distance)
        )
    )
    summaries = shards.drop("members")
    other_summaries = summaries.toDF("bucket", "other", "other_mask", "other_pattern")
    distance = "bit_count((pattern ^ other_pattern) & mask & other_mask)"
    candidates = summaries.join(other_summaries, "bucket").filter(
        f"shard < other AND {distance} <= {max_distance}"
    )
    pairs = with_join_hint(materialize(candidates.select("bucket", "shard", "other")))

    probe_side = shards.join(pairs, ["bucket", "shard"]).withColumnRenamed(
        "members", "queries"
    )
    index_side = shards.selectExpr("bucket", "shard AS other", "members")
    cross_shard = probe_side.join(index_side.hint("merge"), ["bucket", "other"]).select(
        "queries", "members"
    )
    within_shard = shards.filter("size(members) > 1").selectExpr(
        "members AS queries", "members"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_shard_size = max(
                column.value_lengths().to_numpy().max() for column in batch.columns
            )
            step = max(1, _FINGERPRINTS_PER_STEP // int(max_shard_size))
            for offset in range(0, len(batch), step):
                yield _find_spanning_edges(batch[offset : offset + step], max_distance)

    return within_shard.union(cross_shard).mapInArrow(find_edges, "a BIGINT, b BIGINT")


def _build_key_masks(rows: int, max_distance: int) -> list[int]:
    """Build blocking key masks wide enough to keep buckets small.

    Any two fingerprints within ``max_distance`` bits are equal under at least one mask.
    """
    for n_key_blocks in count(1):
        n_blocks = max_distance + n_key_blocks
        if (
            4 * rows <= SHARD_ROWS << (64 * n_key_blocks // n_blocks)
            or math.comb(n_blocks, n_key_blocks) > 50
        ):
            block_masks = [
                sum(1 << bit for bit in range(block, 64, n_blocks))
                for block in range(n_blocks)
            ]
            masks = [sum(subset) for subset in combinations(block_masks, n_key_blocks)]
            return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shards(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Sort each bucket by Gray rank, split it into bounded shards and compute their common bits."""
    ranked = with_columns(fingerprints, {"rank": "fingerprint"})
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = with_columns(
            ranked, {"rank": f"rank ^ shiftrightunsigned(rank, {shift})"}
        )
    bucket_keys = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    bucketed = ranked.selectExpr("*", f"explode(array({bucket_keys})) AS bucket")
    ordered = bucketed.repartitionByRange("bucket", "rank").sortWithinPartitions(
        "bucket", "rank"
    )
    sharded = with_columns(
        ordered, {"shard": f"monotonically_increasing_id() DIV {SHARD_ROWS}"}
    )
    members = "sort_array(collect_list(struct(rank, fingerprint, node)))"
    aggregations = {
        "mask": "~(bit_and(fingerprint) ^ bit_or(fingerprint))",
        "pattern": "bit_and(fingerprint)",
        "members": f"transform({members}, m -> struct(m.fingerprint, m.node))",
    }
    return aggregate(sharded, ["bucket", "shard"], aggregations)


class _TreeLevel(NamedTuple):
    """One tree level: each node's bit mask, bit values and range of children in the level below."""

    masks: np.ndarray
    patterns: np.ndarray
    first_child: np.ndarray | None
    children: np.ndarray | None


class GrayIndex:
    """A forest with one tree per run of Gray-sorted ``fingerprints``; ``sizes`` gives the run lengths."""

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray):
        and_bits = or_bits = fingerprints
        self._levels = [
            _TreeLevel(~np.zeros_like(fingerprints), fingerprints, None, None)
        ]
        while sizes.max() > 1:
            parent_counts = -(-sizes // FANOUT)
            trees, offsets = expand_ranges(np.zeros_like(parent_counts), parent_counts)
            first_child = (sizes.cumsum() - sizes)[trees] + FANOUT * offsets
            child_counts = np.diff(first_child, append=len(and_bits))
            and_bits = np.bitwise_and.reduceat(and_bits, first_child)
            or_bits = np.bitwise_or.reduceat(or_bits, first_child)
            common_masks = ~(and_bits ^ or_bits)
            self._levels[-1].masks[:] &= ~common_masks.repeat(child_counts)
            self._levels.append(
                _TreeLevel(common_masks, and_bits, first_child, child_counts)
            )
            sizes = parent_counts

    def search(
        self, queries: np.ndarray, trees: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree, yielding batches of (query, fingerprint) indices within ``max_distance``."""
        initial_state = (
            np.arange(len(queries)),
            trees,
            np.zeros(len(queries), np.uint8),
        )
        stack = [(len(self._levels) - 1, *initial_state)]
        while stack:
            height, query_idx, nodes, distances = stack.pop()
            level = self._levels[height]
            diff_bits = (queries[query_idx] ^ level.patterns[nodes]) & level.masks[
                nodes
            ]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(distances <= max_distance)
            if not height:
                yield query_idx[candidates], nodes[candidates]
                continue
            for offset in range(0, len(candidates), _VISITS_PER_STEP):
                chunk = candidates[offset : offset + _VISITS_PER_STEP]
                parents, children = expand_ranges(
                    level.first_child[nodes[chunk]], level.children[nodes[chunk]]
                )
                stack.append(
                    (
                        height - 1,
                        query_idx[chunk][parents],
                        children,
                        distances[chunk][parents],
                    )
                )


def _find_spanning_edges(pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Match each row's ``queries`` to its ``members`` and link matched nodes to their component's minimum."""
    (queries, query_nodes), (members, member_nodes) = (
        [field.to_numpy() for field in column.flatten().flatten()]
        for column in pairs.columns
    )
    query_counts, member_counts = (
        column.value_lengths().to_numpy() for column in pairs.columns
    )
    nodes, node_idx = np.unique(
        np.concatenate([query_nodes, member_nodes]), return_inverse=True
    )
    index = GrayIndex(members.view(np.uint64), member_counts)
    roots = np.arange(len(nodes))
    trees = np.arange(len(pairs)).repeat(query_counts)
    for query_idx, member_idx in index.search(
        queries.view(np.uint64), trees, max_distance
    ):
        roots = _union_components(
            roots, node_idx[query_idx], node_idx[len(queries) + member_idx]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each ``(a, b)`` pair and return every node's root (its component's minimum)."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
