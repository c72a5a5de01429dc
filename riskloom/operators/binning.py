"""Supervised binning with a single-feature decision tree per feature, grown best-first.

Starting from one bin, the split that most reduces impurity (the sum over bins of
positives * negatives / rows) is applied repeatedly, until the feature reaches its maximum number of
bins or no valid split remains. Gains are compared as exact fractions; the lowest split wins ties.

Spark first aggregates the rows into class counts per distinct value and range-partitions those into
chunks of bounded size. When a bin spans several chunks, each proposes its best candidate split;
when it lies within one chunk, its whole subtree is grown there. Every pass covers all features, and
only candidate splits are collected to the driver.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.batches import coalesce_batches, batch_to_matrix
from riskloom.functions.sql import aggregate, literal, format_literals, select_columns
from riskloom.functions.values import bucketize
from riskloom.operators import running
from riskloom.operators.relational import filter_labelled, melt
from riskloom.operators.roc import CLASS_SUMS, count_classes
from riskloom.operators.summaries import Summary, summarize
from riskloom.session import materialize, create_small_df

# Approximate binning starts with this many buckets per feature. Each refinement pass splits at most
# MAX_BUCKET_SPLITS_PER_PASS of them, each into SUB_BUCKETS_PER_SPLIT sub-buckets.
SUMMARY_BUCKETS = 16_384
MAX_BUCKET_SPLITS_PER_PASS = 256
SUB_BUCKETS_PER_SPLIT = 64

_ROWS_PER_STEP = 200_000
_BIN_SCHEMA = (
    "feature STRING, bin INT, lower_cut DOUBLE, upper_cut DOUBLE, "
    "positives BIGINT, negatives BIGINT"
)
_CHUNK_SCHEMA = (
    "feature STRING, chunk INT, "
    "value ARRAY<DOUBLE>, positives ARRAY<BIGINT>, negatives ARRAY<BIGINT>"
)
_SPLIT_CANDIDATE_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "low": pa.list_(pa.int64()),
        "high": pa.list_(pa.int64()),
        "mark": pa.list_(pa.int64()),
        "value": pa.float64(),
    }
)


@dataclass(frozen=True)
class Bins:
    """The bins of one feature. Bin ``i`` covers the interval ``(cuts[i - 1], cuts[i]]``."""

    cuts: tuple[float, ...] = ()
    positives: tuple[int, ...] = (0,)
    negatives: tuple[int, ...] = (0,)


class _CumulativeCounts(NamedTuple):
    """A boundary between two values, identified by the row and positive counts below it."""

    rows: int
    positives: int


class _Split(NamedTuple):
    mark: _CumulativeCounts
    value: float


class _Segment(NamedTuple):
    """A tree node: the bin between two boundaries, which may still be split."""

    low: _CumulativeCounts
    high: _CumulativeCounts

    @property
    def rows(self) -> int:
        return self.high.rows - self.low.rows

    @property
    def positives(self) -> int:
        return self.high.positives - self.low.positives

    def priority(self, boundary: _CumulativeCounts) -> tuple[Fraction, int]:
        """Return a sort key that orders splits by descending gain, then ascending position."""
        left_rows = boundary.rows - self.low.rows
        excess = (
            boundary.positives - self.low.positives
        ) * self.rows - self.positives * left_rows
        return (
            -Fraction(excess**2, left_rows * (self.rows - left_rows) * self.rows),
            boundary.rows,
        )


class _TreeSpec(NamedTuple):
    """The fixed inputs of a feature's tree: root segment, size limits and chunk offsets."""

    root: _Segment
    cap: int
    min_rows: int
    starts: dict[int, _CumulativeCounts]
    next_values: dict[int, float]

    def chunks_of(self, segments: Sequence[_Segment]) -> str:
        """Return a SQL predicate that selects the chunks overlapping any of the segments."""
        chunk_ids = list(self.starts)
        starts = list(self.starts.values())
        spans = (
            (bisect_right(starts, low), bisect_left(starts, high))
            for low, high in segments
        )
        return " OR ".join(
            f"chunk BETWEEN {chunk_ids[a - 1]} AND {chunk_ids[b - 1]}" for a, b in spans
        )

    def grow(
        self, root: _Segment, find_split: Callable[[_Segment], _Split | None]
    ) -> list[_Split]:
        splits, heap, new_leaves = [], [], [root]
        while len(splits) + 1 < self.cap:
            for segment in new_leaves:
                is_impure = 0 < segment.positives < segment.rows
                if (
                    is_impure
                    and segment.rows >= 2 * self.min_rows
                    and (split := find_split(segment))
                ):
                    heapq.heappush(heap, (segment.priority(split.mark), segment, split))
            if not heap:
                break
            _, segment, split = heapq.heappop(heap)
            splits.append(split)
            new_leaves = [
                _Segment(segment.low, split.mark),
                _Segment(split.mark, segment.high),
            ]
        return sorted(splits)


class _Chunk:
    """A contiguous range of one feature's sorted values, with cumulative counts at each value."""

    def __init__(self, tree: _TreeSpec, number: int, counts: Sequence[np.ndarray]):
        values, positives, negatives = counts
        self.start = tree.starts[number]
        self.tree = tree
        self.values = np.append(values, tree.next_values[number])
        self.rows = self.start.rows + np.cumsum(positives + negatives)
        self.positives = self.start.positives + np.cumsum(positives)

    def propose(self, segments: Sequence[_Segment]) -> dict[_Segment, _Split | None]:
        """Return the best split within this chunk for each segment.

        Segments that lie entirely within the chunk also get splits for their descendants.
        """
        candidates = {}
        for segment in segments:
            if (
                self.start.rows <= segment.low.rows
                and segment.high.rows <= self.rows[-1]
            ):
                self.tree.grow(
                    segment, lambda s: candidates.setdefault(s, self._best_cut(s))
                )
            elif split := self._best_cut(segment):
                candidates[segment] = split
        return candidates

    def _best_cut(self, segment: _Segment) -> _Split | None:
        start = np.searchsorted(self.rows, segment.low.rows + self.tree.min_rows)
        stop = np.searchsorted(
            self.rows, segment.high.rows - self.tree.min_rows, "right"
        )
        if start >= stop:
            return None
        # Use floats to shortlist splits within rounding error of the best, then compare exactly.
        left_rows = (self.rows[start:stop] - segment.low.rows).astype(float)
        left_positives = self.positives[start:stop] - segment.low.positives
        excess = np.abs(left_positives - left_rows * (segment.positives / segment.rows))
        error = left_rows * 1e-14
        scale = np.sqrt(left_rows * (segment.rows - left_rows))
        is_near_best = (excess + error) / scale >= np.max((excess - error) / scale)
        best_idx = min(
            start + np.flatnonzero(is_near_best),
            key=lambda i: segment.priority(self._mark(i)),
        )
        lower, upper = self.values[best_idx : best_idx + 2].tolist()
        midpoint = lower / 2 + upper / 2
        return _Split(
            self._mark(best_idx), midpoint if lower <= midpoint < upper else lower
        )

    def _mark(self, idx: int) -> _CumulativeCounts:
        return _CumulativeCounts(int(self.rows[idx]), int(self.positives[idx]))


def fit_bins_from_counts(
    counts: DataFrame, caps: Mapping[str, int], min_rows: int | Fraction
) -> dict[str, Bins]:
    """Fit bins for each ``feature`` from ``positives`` and ``negatives`` per numeric ``value``.

    ``min_rows`` is the minimum bin size, as a row count or a fraction of the rows. Features without
    rows are omitted. ``counts`` must have one row per feature and value. It is scanned several
    times, so it should be materialized.
    """
    chunked_counts, chunk_stats = _split_into_chunks(counts)
    trees = {
        feature: _build_tree_spec(list(feature_stats), caps[feature], min_rows)
        for feature, feature_stats in groupby(
            sorted(chunk_stats), key=lambda row: row.feature
        )
    }
    chunks_df = chunked_counts.groupBy("feature", "chunk").applyInArrow(
        _collapse_chunk, _CHUNK_SCHEMA
    )
    if len(chunk_stats) > len(trees):
        chunks_df.persist()
    known_splits = {feature: {} for feature in trees}
    while True:
        results = {
            feature: _grow_with_known_splits(tree, known_splits[feature])
            for feature, tree in trees.items()
        }
        pending = {
            feature: segments for feature, (_, segments) in results.items() if segments
        }
        if not pending:
            chunks_df.unpersist()
            return {
                name: _build_bins(trees[name].root, results[name][0])
                for name in caps
                if name in trees
            }
        for feature, new_splits in _find_best_splits(chunks_df, trees, pending).items():
            known_splits[feature] |= new_splits


def _split_into_chunks(counts: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Assign chunk IDs and collect per-chunk statistics. Low-cardinality features get one chunk."""
    agg_exprs = {"size": "count(*)", "least": "min(value)", **CLASS_SUMS}
    chunked_counts = counts.selectExpr("*", "0 AS chunk")
    chunk_stats = aggregate(chunked_counts, ["feature", "chunk"], agg_exprs).collect()
    if large_features := [
        row.feature for row in chunk_stats if row.size > running.ROWS_PER_RANGE
    ]:
        is_large = f"feature IN ({format_literals(large_features)})"
        boundaries = running.compute_range_boundaries(
            counts.where(is_large), (), "value"
        )
        chunked_counts = counts.selectExpr(
            "*", f"IF({is_large}, {bucketize('value', boundaries)}, 0) AS chunk"
        )
        chunk_stats = aggregate(
            chunked_counts, ["feature", "chunk"], agg_exprs
        ).collect()
    return chunked_counts, chunk_stats


def _collapse_chunk(counts):
    """Collapse a chunk into one row of sorted arrays, which later passes read much faster."""
    counts = counts.sort_by("value").combine_chunks()
    arrays = {
        name: pa.ListArray.from_arrays([0, counts.num_rows], counts[name].chunk(0))
        for name in ("value", "positives", "negatives")
    }
    return pa.table(
        {"feature": counts["feature"][:1], "chunk": counts["chunk"][:1], **arrays}
    )


def _build_tree_spec(
    chunk_stats: Sequence[Row], max_bins: int, min_rows: int | Fraction
) -> _TreeSpec:
    starts = {}
    next_values = {}
    totals = _CumulativeCounts(0, 0)
    for row, next_row in zip_longest(chunk_stats, chunk_stats[1:]):
        starts[row.chunk] = totals
        next_values[row.chunk] = next_row.least if next_row else math.inf
        totals = _CumulativeCounts(
            totals.rows + row.positives + row.negatives,
            totals.positives + row.positives,
        )
    min_bin_size = (
        math.ceil(min_rows * totals.rows)
        if isinstance(min_rows, Fraction)
        else min_rows
    )
    return _TreeSpec(
        _Segment(_CumulativeCounts(0, 0), totals),
        max_bins,
        max(1, min_bin_size),
        starts,
        next_values,
    )


def _grow_with_known_splits(
    tree: _TreeSpec, known_splits: Mapping[_Segment, _Split | None]
) -> tuple[list[_Split], list[_Segment]]:
    """Grow the tree from known splits; return its splits and the segments still to be searched."""
    pending = []

    def get_known_split(segment: _Segment) -> _Split | None:
        if segment not in known_splits:
            pending.append(segment)
        return known_splits.get(segment)

    return tree.grow(tree.root, get_known_split), pending


def _find_best_splits(
    chunks_df: DataFrame,
    trees: Mapping[str, _TreeSpec],
    pending: Mapping[str, Sequence[_Segment]],
) -> dict[str, dict[_Segment, _Split | None]]:
    """Find the best split of every pending segment in a single pass.

    Segments that lie within one chunk also get splits for their descendants.
    """

    def propose_splits(batches):
        for batch in batches:
            for name, chunk_id, *arrays in zip(*batch.columns):
                feature, counts = name.as_py(), [
                    array.values.to_numpy() for array in arrays
                ]
                candidates = _Chunk(trees[feature], chunk_id.as_py(), counts).propose(
                    pending[feature]
                )
                records = [
                    {
                        "feature": feature,
                        **segment._asdict(),
                        **(split._asdict() if split else {}),
                    }
                    for segment, split in candidates.items()
                ]
                yield pa.RecordBatch.from_pylist(records, _SPLIT_CANDIDATE_SCHEMA)

    predicates = [f"feature IN ({format_literals(pending)})"] + [
        f"(feature <> {literal(feature)} OR {trees[feature].chunks_of(segments)})"
        for feature, segments in pending.items()
        if len(trees[feature].starts) > 1
    ]
    candidates_df = chunks_df.where(" AND ".join(predicates)).mapInArrow(
        propose_splits, from_arrow_schema(_SPLIT_CANDIDATE_SCHEMA)
    )
    best_splits = {
        feature: dict.fromkeys(segments) for feature, segments in pending.items()
    }
    for row in candidates_df.collect():
        segment = _Segment(_CumulativeCounts(*row.low), _CumulativeCounts(*row.high))
        current_best = best_splits[row.feature].setdefault(segment)
        if row.mark:
            split = _Split(_CumulativeCounts(*row.mark), row.value)
            if not current_best or segment.priority(split.mark) < segment.priority(
                current_best.mark
            ):
                best_splits[row.feature][segment] = split
    return best_splits


def _build_bins(root: _Segment, splits: Sequence[_Split]) -> Bins:
    boundaries = [root.low, *(split.mark for split in splits), root.high]
    segments = [_Segment(low, high) for low, high in pairwise(boundaries)]
    return Bins(
        tuple(split.value for split in splits),
        tuple(segment.positives for segment in segments),
        tuple(segment.rows - segment.positives for segment in segments),
    )


def _unpivot_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = melt(filter_labelled(rows), ["label"], columns, "feature", "value")
    return long_df.where("value IS NOT NULL")


def tree_bins(
    rows: DataFrame, caps: Mapping[str, int], min_rows: int | Fraction
) -> dict[str, Bins]:
    """Fit exact bins for numeric columns, considering every midpoint between adjacent values."""
    counts = count_classes(_unpivot_features(rows, list(caps)), ["feature", "value"])
    return fit_bins_from_counts(materialize(counts), caps, min_rows)


def approximate_tree_bins(
    rows: DataFrame,
    caps: Mapping[str, int],
    min_rows: int | Fraction,
    tolerance: float = 0.02,
) -> dict[str, Bins]:
    """Fit bins on summary bucket boundaries, so that shuffle size does not grow with cardinality.

    Buckets are refined in further passes while splits inside them could still reduce impurity by
    more than the fraction ``tolerance``, which detects narrow single-class ranges. All counts are
    exact.
    """
    features, bins = list(caps), {}
    labelled_df = select_columns(filter_labelled(rows), ["label", *features])
    full_range = np.array([[-math.inf], [math.inf], [0], [0]])
    to_refine = dict.fromkeys(features, full_range)
    retained = dict.fromkeys(features, full_range[:, :0])
    capacity = SUMMARY_BUCKETS
    while to_refine:
        summaries = summarize(
            labelled_df, partial(_extract_bucket_values, to_refine), capacity
        )
        active_features = list(to_refine)
        to_refine = {}
        capacity = SUB_BUCKETS_PER_SPLIT
        for feature_idx, keys in groupby(sorted(summaries), key=lambda key: key[0]):
            name = active_features[feature_idx]
            buckets = np.hstack([retained[name], *(summaries[key] for key in keys)])
            buckets = buckets[:, buckets[0].argsort()]
            bins[name] = _fit_bins_from_summary(Summary(*buckets), caps[name], min_rows)
            if len(
                refine_idx := _find_buckets_to_refine(
                    Summary(*buckets), bins[name], caps[name], tolerance
                )
            ):
                to_refine[name], retained[name] = buckets[:, refine_idx], np.delete(
                    buckets, refine_idx, axis=1
                )
    return bins


def _extract_bucket_values(buckets: Mapping[str, np.ndarray], batches):
    """Yield the values and labels that fall into each of a feature's ascending buckets."""
    for table in coalesce_batches(batches, _ROWS_PER_STEP):
        for feature_idx, (name, (lower_bounds, upper_bounds, *_)) in enumerate(
            buckets.items()
        ):
            matrix = batch_to_matrix(table, [name, "label"])
            values, labels = matrix[:, matrix[0].argsort()]
            spans = zip(
                values.searchsorted(lower_bounds),
                values.searchsorted(upper_bounds, "right"),
            )
            for bucket_idx, (start, stop) in enumerate(spans):
                yield (feature_idx, bucket_idx), values[start:stop], labels[start:stop]


def _fit_bins_from_summary(
    summary: Summary, max_bins: int, min_rows: int | Fraction
) -> Bins:
    positives = summary.positives.astype(int)
    negatives = summary.negatives.astype(int)
    totals = Row(
        chunk=0, positives=int(positives.sum()), negatives=int(negatives.sum())
    )
    tree = _build_tree_spec([totals], max_bins, min_rows)
    chunk = _Chunk(tree, 0, [np.arange(len(positives)), positives, negatives])
    bins = _build_bins(tree.root, tree.grow(tree.root, chunk.propose([tree.root]).get))
    return replace(
        bins, cuts=tuple(float(summary.greatest[int(cut)]) for cut in bins.cuts)
    )


def _find_buckets_to_refine(
    summary: Summary, bins: Bins, max_bins: int, tolerance: float
) -> np.ndarray:
    """Return the indices of the buckets to refine.

    A split inside a bucket can at best isolate its minority class, which bounds the possible gain.
    """
    impurity = sum(p * n / (p + n) for p, n in zip(bins.positives, bins.negatives))
    max_gain = np.minimum(summary.positives, summary.negatives) * (
        summary.least < summary.greatest
    )
    top_idx = np.argsort(-max_gain, kind="stable")[:MAX_BUCKET_SPLITS_PER_PASS]
    if max_gain[top_idx[: max_bins - 1]].sum() <= tolerance * impurity:
        return top_idx[:0]
    return np.sort(top_idx[max_gain[top_idx] > 0])


def build_bin_table(spark: SparkSession, bins: Mapping[str, Bins]) -> DataFrame:
    """Return one row per feature and bin, with its bounds (null if unbounded) and class counts."""
    records = (
        (feature, bin_idx, *values)
        for feature, feature_bins in bins.items()
        for bin_idx, values in enumerate(
            zip(
                (None, *feature_bins.cuts),
                (*feature_bins.cuts, None),
                feature_bins.positives,
                feature_bins.negatives,
            )
        )
    )
    return create_small_df(spark, records, _BIN_SCHEMA)
