"""Exact AUCs for many scores over the same rows, such as every feature or every model stage.

Unpivoting a hundred scores per row into a hundred rows would be dominated by per-row overhead.
Instead, each task builds sorted runs of its own scores, and Spark shuffles slices of those runs,
as arrays, to the task that handles the corresponding key and score range.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.batches import batch_to_matrix
from riskloom.functions.sql import (
    aggregate,
    array_literal,
    format_literals,
    select_columns,
)
from riskloom.operators import running
from riskloom.operators.relational import limit_sketch_partitions, filter_labelled
from riskloom.operators.roc import auc_from_parts
from riskloom.session import materialize, broadcast_value

# Number of scores a task buffers before flushing them as sorted runs.
SCORES_PER_FLUSH = 8_000_000

_MAX_EDGES = 1 << 22
_SCORES_PER_SAMPLE = 256
_RANGES_PER_STREAMED_RANGE = 4
_RUN_SCHEMA = (
    "key ARRAY<INT>, label INT, scores ARRAY<DOUBLE>, counts ARRAY<INT>, part INT"
)

Scorer = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[tuple, np.ndarray, np.ndarray]]
]


def compute_column_aucs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``auc`` and class counts for each column (``feature``) that has values."""

    def score_batches(batches):
        for batch in batches:
            labels, *features = batch_to_matrix(batch, ["label", *columns])
            for i, values in enumerate(features):
                yield (i,), values, np.where(np.isnan(values), -1, labels)

    auc_df = compute_grouped_aucs(
        select_columns(filter_labelled(df), ["label", *columns]),
        score_batches,
        ["place"],
    )
    feature_expr = {"feature": f"array({format_literals(columns)})[place]"}
    return select_columns(
        auc_df, ("feature", "positives", "negatives", "auc"), feature_expr
    )


def compute_grouped_aucs(
    df: DataFrame, scorer: Scorer, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``roc_auc`` per group for scores generated from each task's Arrow batches.

    ``scorer`` yields ``(key, scores, labels)``, where the key is a tuple of integers, one for each
    of ``group_cols``. The number of distinct keys must not grow with the row count.
    """
    runs = materialize(
        df.mapInArrow(lambda batches: _sort_runs(scorer(batches)), _RUN_SCHEMA)
    )
    group_sizes = aggregate(runs, ["key"], {"size": "sum(size(scores))"}).collect()
    max_group_size = max((group.size for group in group_sizes), default=0)
    num_ranges = min(
        math.ceil(max_group_size / running.ROWS_PER_RANGE),
        _MAX_EDGES // max(1, len(group_sizes)),
    )
    if num_ranges > 1:
        broadcast_edges = broadcast_value(
            df.sparkSession, _estimate_range_edges(runs, num_ranges)
        )
        runs = runs.mapInArrow(
            lambda batches: _slice_runs(batches, broadcast_edges.value), _RUN_SCHEMA
        )
    return _compute_aucs_from_runs(runs, group_cols)


def compute_streaming_aucs(
    df: DataFrame, scorer: Callable, group_cols: Sequence[str], max_scores: int
) -> DataFrame:
    """Like ``compute_grouped_aucs``, but stream scores to the shuffle without materializing them.

    ``max_scores`` is an upper bound on the number of scores per key. ``scorer`` also takes a stride
    n and scores only every n-th row. This sample determines the range boundaries, which only affect
    load balancing; the AUCs are exact over all rows regardless of the boundaries.
    """

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sort_runs(scorer(batches, _SCORES_PER_SAMPLE))

    edges_by_key = {}
    max_range_size = _RANGES_PER_STREAMED_RANGE * running.ROWS_PER_RANGE
    if max_scores > max_range_size:
        samples_per_range = math.ceil(max_range_size / _SCORES_PER_SAMPLE)
        grouped_samples = df.mapInArrow(sample_runs, _RUN_SCHEMA).groupBy("key")
        edges_df = grouped_samples.applyInArrow(
            lambda runs: _edges_from_sample(runs, samples_per_range),
            "key ARRAY<INT>, edges ARRAY<DOUBLE>",
        )
        edges_by_key = {
            tuple(key): np.array(edges) for key, edges in edges_df.collect()
        }
    broadcast_edges = broadcast_value(df.sparkSession, edges_by_key)
    runs = df.mapInArrow(
        lambda batches: _sort_runs(scorer(batches, 1), broadcast_edges.value),
        _RUN_SCHEMA,
    )
    return _compute_aucs_from_runs(runs, group_cols)


def _edges_from_sample(runs: pa.Table, samples_per_range: int) -> pa.Table:
    scores, counts = (
        runs[name].combine_chunks().flatten().to_numpy()
        for name in ("scores", "counts")
    )
    edges = np.unique(
        np.sort(scores.repeat(counts))[samples_per_range::samples_per_range]
    )
    return pa.table(
        {"key": runs["key"][:1], "edges": pa.array([edges], pa.list_(pa.float64()))}
    )


def _compute_aucs_from_runs(runs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts_df = runs.groupBy("key", "part").applyInArrow(
        _count_wins,
        "key ARRAY<INT>, part INT, positives BIGINT, negatives BIGINT, wins DOUBLE",
    )
    key_exprs = {name: f"key[{i}]" for i, name in enumerate(group_cols)}
    return auc_from_parts(
        select_columns(counts_df, counts_df.columns, key_exprs), group_cols, "part"
    )


def compute_local_auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """Return the AUC of in-memory scores, or None if either class is missing."""
    negatives, positives = (np.sort(scores[labels == label]) for label in (0, 1))
    doubled_wins = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    num_pairs = len(positives) * len(negatives)
    return int(doubled_wins) / 2 / num_pairs if num_pairs else None


def _build_run_batch(
    key, label: int, scores: np.ndarray, counts: np.ndarray, edges=()
) -> pa.RecordBatch:
    """Split sorted distinct scores and their counts at ``edges``, one row per non-empty range."""
    split_indices = np.concatenate(
        [[0], np.searchsorted(scores, edges, "right"), [len(scores)]]
    )
    range_ids = np.flatnonzero(np.diff(split_indices)).astype(np.int32)
    offsets = np.append(split_indices[range_ids], len(scores))
    return pa.record_batch(
        {
            "key": pa.repeat(pa.scalar(key, pa.list_(pa.int32())), len(range_ids)),
            "label": np.full(len(range_ids), label, np.int32),
            "scores": pa.ListArray.from_arrays(offsets, scores),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            "part": range_ids,
        }
    )


def _sort_runs(
    scored_batches: Iterable[tuple], edges_by_key: dict | None = None
) -> Iterator[pa.RecordBatch]:
    buffers, num_buffered = defaultdict(list), 0

    def flush():
        while buffers:
            (key, label), arrays = buffers.popitem()
            scores, counts = np.unique(np.concatenate(arrays), return_counts=True)
            if len(scores):
                yield _build_run_batch(
                    key, label, scores, counts, (edges_by_key or {}).get(key, ())
                )

    for key, scores, labels in scored_batches:
        for label in (0, 1):
            buffers[key, label].append(scores[labels == label])
        if (num_buffered := num_buffered + len(scores)) >= SCORES_PER_FLUSH:
            yield from flush()
            num_buffered = 0
    yield from flush()


def _estimate_range_edges(runs: DataFrame, num_ranges: int) -> dict[tuple, np.ndarray]:
    """Estimate boundaries that split each key's runs into similar-sized ranges, using a sample."""
    sample_expr = f"""transform(sequence(0, size(scores) DIV {_SCORES_PER_SAMPLE}),
                           _at -> scores[pmod(hash(_at, scores[0], size(scores)), size(scores))])"""
    probabilities = array_literal([i / num_ranges for i in range(1, num_ranges)])
    edges_agg = {
        "edges": f"percentile_approx(probe, {probabilities}, {4 * num_ranges})"
    }
    sample_df = limit_sketch_partitions(runs).selectExpr(
        "key", f"explode({sample_expr}) AS probe"
    )
    edges_df = aggregate(sample_df, ["key"], edges_agg)
    return {tuple(key): np.unique(edges) for key, edges in edges_df.collect()}


def _slice_runs(
    batches: Iterator[pa.RecordBatch], edges_by_key: dict
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, label, scores, counts, _ in zip(*batch.columns):
            key = tuple(key.as_py())
            arrays = (scores.values.to_numpy(), counts.values.to_numpy())
            yield _build_run_batch(key, label.as_py(), *arrays, edges_by_key[key])


def _count_wins(runs):
    def get_class_arrays(label):
        class_runs = runs.filter(runs["label"].to_numpy() == label)
        return (
            class_runs[name].combine_chunks().flatten().to_numpy()
            for name in ("scores", "counts")
        )

    (negatives, negative_counts), (positives, positive_counts) = get_class_arrays(
        0
    ), get_class_arrays(1)
    sort_order = np.argsort(negatives, kind="stable")
    negatives, cumulative_negatives = negatives[sort_order], np.append(
        0.0, negative_counts[sort_order].cumsum()
    )
    doubled_wins = sum(
        cumulative_negatives[np.searchsorted(negatives, positives, side)]
        for side in ("left", "right")
    )
    return pa.table(
        {
            "key": runs["key"][:1],
            "part": runs["part"][:1],
            "positives": [int(positive_counts.sum())],
            "negatives": [int(negative_counts.sum())],
            "wins": [float(positive_counts @ doubled_wins) / 2],
        }
    )
