"""Batch inference for boosted models stored as a table of tree nodes.

Traversal starts at node 0 of each tree. At a split, a row goes left if its value is below the
threshold, or if it is missing (null or NaN) and ``missing_left`` is set. A model's margin is the
sum of the leaf values reached, and its probability is 1 / (1 + exp(-margin)).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from riskloom.functions.batches import batch_to_matrix
from riskloom.functions.sql import (
    aggregate,
    array_literal,
    with_columns,
    format_literals,
    select_columns,
    over_clause,
)
from riskloom.operators.many_aucs import compute_grouped_aucs
from riskloom.operators.relational import filter_labelled, union_all
from riskloom.session import materialize, broadcast_value

# Node budget per broadcast, at 40 bytes per node. Larger collections are scored in several passes.
NODES_PER_PASS = 4_000_000
# A model is never split across passes. 3000 trees of depth 5 have under 200,000 nodes.
MAX_MODEL_NODES = 20_000_000

NODE_SCHEMA = (
    "tree INT, node INT, is_leaf BOOLEAN, feature STRING, threshold DOUBLE, "
    "missing_left BOOLEAN, left_node INT, right_node INT, leaf_value DOUBLE"
)

_MODEL_ROUND_KEY = ("model", "round_no")
_NODE_KEY = ("model", "tree", "node")


def sigmoid_expr(margin_expr: str) -> str:
    """Return a SQL expression that converts a margin to the probability of label 1."""
    return f"1 / (1 + exp(-{margin_expr}))"


@dataclass(frozen=True)
class _Forest:
    """One model as per-node arrays. Leaves point to themselves, so traversal depth is fixed."""

    keys: np.ndarray
    roots: np.ndarray
    depth: int
    lines: np.ndarray
    thresholds: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: Sequence[str]) -> "_Forest":
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        arrays = {
            name: nodes[name].to_numpy()
            for name in nodes.column_names
            if name != "feature"
        }
        root_keys = arrays["tree"].astype(np.int64) << 32
        is_leaf = arrays["is_leaf"]
        keys = root_keys + arrays["node"]
        child_keys = np.stack(
            [root_keys + arrays["right_node"], root_keys + arrays["left_node"]], axis=1
        )
        child_keys[is_leaf] = keys[is_leaf, None]
        if not np.isin(child_keys, keys).all() or not np.isin(root_keys, keys).all():
            raise ValueError("a tree lacks its root or a child of one of its splits")
        children = np.searchsorted(keys, child_keys)
        roots = np.flatnonzero(arrays["node"] == 0)
        depth, frontier = 0, roots
        while len(splits := frontier[~is_leaf[frontier]]):
            depth = depth + 1
            frontier = np.unique(children[splits])
            if depth > len(keys):
                raise ValueError("a tree has a path that never reaches a leaf")
        feature_indices = pc.index_in(
            nodes["feature"], pa.array(features, pa.string())
        ).fill_null(0)
        splits = (
            feature_indices.to_numpy().astype(np.intp),
            arrays["threshold"],
            arrays["missing_left"],
        )
        return cls(keys, roots, depth, *splits, children, arrays["leaf_value"])

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, tree by tree. ``matrix`` has shape (features, rows)."""
        row_indices = np.arange(matrix.shape[1])
        feature_offsets = self.lines * len(row_indices)
        for root in self.roots:
            node_indices = np.full(len(row_indices), root)
            for _ in range(self.depth):
                feature_values = matrix.take(
                    feature_offsets.take(node_indices) + row_indices
                )
                goes_left = feature_values < self.thresholds.take(node_indices)
                goes_left |= np.isnan(feature_values) & self.missing_left.take(
                    node_indices
                )
                node_indices = self.children.take(2 * node_indices + goes_left)
            yield node_indices

    def margins(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margin of every row after each tree."""
        return accumulate(map(self.values.take, self.leaves(matrix)))

    def visits(self, matrix: np.ndarray) -> np.ndarray:
        """Count the rows that reach each node."""
        counts = np.zeros(len(self.keys), np.int64)
        for leaf_indices in self.leaves(matrix):
            np.add.at(counts, leaf_indices, 1)
        split_indices = np.flatnonzero(self.children[:, 0] != np.arange(len(counts)))
        for _ in range(self.depth):
            counts[split_indices] = counts[self.children[split_indices]].sum(axis=1)
        return counts


class ModelCollection:
    """Models loaded from a table of ``model`` and ``NODE_SCHEMA`` columns, ordered as in ``names``."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        agg_exprs = {
            "size": "count(*)",
            "trees": "max(tree)",
            "features": "collect_set(feature) FILTER (WHERE NOT is_leaf)",
        }
        models = sorted(aggregate(nodes, ["model"], agg_exprs).collect())
        self.names = [model.model for model in models]
        self.trees = {model.model: model.trees for model in models}
        self.features = sorted({name for model in models for name in model.features})
        self._passes, nodes_in_pass = [[]], 0
        for model in models:
            if model.size > MAX_MODEL_NODES:
                raise ValueError(
                    f"model {model.model} has too many nodes to share: {model.size}"
                )
            if nodes_in_pass and nodes_in_pass + model.size > NODES_PER_PASS:
                self._passes.append([])
                nodes_in_pass = 0
            self._passes[-1].append(model.model)
            nodes_in_pass += model.size
        self._shared = {}

    def margins(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        tree_limits: Mapping[str, Mapping[int, int]],
    ) -> DataFrame:
        """Return ``keep_cols`` and an array of per-model margins for each ``tree_limits`` entry.

        ``tree_limits`` maps each output column to the number of trees to use from each model. Pass
        ``self.trees`` as the limits to use all trees.
        """
        features = self._check(df)
        input_fields = [
            df.schema[name] for name in dict.fromkeys([*keep_cols, *features])
        ]
        margin_fields = [
            StructField(name, ArrayType(DoubleType())) for name in tree_limits
        ]
        df = select_columns(
            df,
            [*keep_cols, *features],
            dict.fromkeys(tree_limits, "array_repeat(0D, 0)"),
        )
        for pass_no, model_ids in enumerate(self._passes, start=1):
            is_last = pass_no == len(self._passes)
            schema = StructType(
                [
                    *(f for f in input_fields if f.name in keep_cols or not is_last),
                    *margin_fields,
                ]
            )
            pass_limits = {
                output_col: [
                    min(limits[model_id], self.trees[model_id])
                    for model_id in model_ids
                ]
                for output_col, limits in tree_limits.items()
            }
            scorer = _make_scorer(
                self._forests(model_ids), features, pass_limits, schema.names
            )
            df = df.mapInArrow(scorer, schema)
            df = df if is_last else materialize(df)
        return df

    def mean_probability(
        self, df: DataFrame, keep_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return ``keep_cols`` and the unweighted mean probability across all models."""
        sum_expr = f"aggregate(_margins, 0D, (_total, _margin) -> _total + {sigmoid_expr('_margin')})"
        scored_df = self.margins(df, keep_cols, {"_margins": self.trees})
        return select_columns(
            scored_df,
            keep_cols,
            {output_col: f"try_divide({sum_expr}, size(_margins))"},
        )

    def scaled_mean(
        self, df: DataFrame, tree_limits: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Min-max scale each model's probabilities over all rows, then average them per ``id``.

        The output ``label`` is a ranking score, not a probability. Each row's scores are kept in
        one array, so averaging needs no shuffle.
        """
        scored_df = self.margins(df, ["id"], {"margins": tree_limits or self.trees})
        probabilities_expr = f"transform(margins, _margin -> {sigmoid_expr('_margin')})"
        scored_df = materialize(
            select_columns(scored_df, ["id"], {"scores": probabilities_expr})
        )
        agg_exprs = {"least": "min(score)", "width": "max(score) - min(score)"}
        exploded_df = scored_df.selectExpr("posexplode(scores) AS (place, score)")
        model_stats = sorted(aggregate(exploded_df, ["place"], agg_exprs).collect())
        mins = array_literal([stats.least for stats in model_stats] or [0.0])
        ranges = array_literal([stats.width or 1.0 for stats in model_stats] or [1.0])
        scaled_expr = f"transform(scores, (_score, _at) -> (_score - {mins}[_at]) / {ranges}[_at])"
        sum_expr = f"aggregate({scaled_expr}, 0D, (_total, _score) -> _total + _score)"
        return select_columns(
            scored_df, ["id"], {"label": f"try_divide({sum_expr}, size(scores))"}
        )

    def auc_by_round(self, df: DataFrame, patience: int) -> DataFrame:
        """Compute each model's exact ``auc`` on the labelled rows per round, with early stopping.

        ``best_round`` is the earliest round with the highest AUC so far. A model's output ends
        after ``patience`` rounds without improvement.
        """
        features = self._check(df)
        labelled_df = select_columns(filter_labelled(df), ["label", *features])
        auc_df = union_all(
            compute_grouped_aucs(
                labelled_df,
                _make_staged_scorer(self._forests(model_ids), features),
                _MODEL_ROUND_KEY,
            )
            for model_ids in self._passes
        )
        all_rounds_df = self.nodes.filter("node = 0").selectExpr(
            "model", "tree AS round_no"
        )
        auc_df = aggregate(
            union_all([all_rounds_df, auc_df]), _MODEL_ROUND_KEY, {"auc": "max(auc)"}
        )
        best_round_expr = f"max_by(round_no, struct(auc, -round_no)) {over_clause(['model'], 'round_no')}"
        history_df = select_columns(
            auc_df, (*_MODEL_ROUND_KEY, "auc"), {"best_round": best_round_expr}
        )
        stop_expr = f"min(IF(round_no - best_round >= {patience}, round_no, NULL)) {over_clause(['model'])}"
        return (
            with_columns(history_df, {"_stop": stop_expr})
            .filter("(round_no > _stop) IS NOT TRUE")
            .drop("_stop")
        )

    def node_visits(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return the node table with ``output_col`` counting the rows that reach each node."""
        features = self._check(df)
        schema = "model INT, tree INT, node INT, visits BIGINT"
        features_df = select_columns(df, features or df.columns[:1])
        partial_counts_df = union_all(
            features_df.mapInArrow(
                _make_node_visit_counter(self._forests(model_ids), features), schema
            )
            for model_ids in self._passes
        )
        totals_df = aggregate(partial_counts_df, _NODE_KEY, {"_visits": "sum(visits)"})
        joined_df = self.nodes.join(totals_df, list(_NODE_KEY), "left")
        return select_columns(
            joined_df, self.nodes.columns, {output_col: "coalesce(_visits, 0)"}
        )

    def _check(self, df: DataFrame) -> list[str]:
        if missing_cols := sorted(set(self.features) - set(df.columns)):
            raise ValueError(
                f"the models use columns that are absent: {', '.join(missing_cols)}"
            )
        return self.features

    def _forests(self, model_ids: Sequence[int]) -> Broadcast:
        if tuple(model_ids) not in self._shared:
            nodes = self.nodes.filter(
                f"model IN ({format_literals(model_ids) or 'NULL'})"
            ).toArrow()
            forests = {
                model_id: _Forest.from_nodes(
                    nodes.filter(pc.field("model") == model_id), self.features
                )
                for model_id in model_ids
            }
            self._shared[tuple(model_ids)] = broadcast_value(
                self.nodes.sparkSession, forests
            )
        return self._shared[tuple(model_ids)]


def _make_scorer(
    forests: Broadcast,
    features: Sequence[str],
    tree_limits: Mapping[str, list[int]],
    columns: list[str],
):
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, num_rows = batch_to_matrix(batch, features), batch.num_rows
            margins_by_col = {
                output_col: np.zeros((num_rows, len(forests.value)))
                for output_col in tree_limits
            }
            for model_index, forest in enumerate(forests.value.values()):
                max_round = max(limits[model_index] for limits in tree_limits.values())
                for round_no, margins in zip(
                    range(1, max_round + 1), forest.margins(matrix)
                ):
                    for output_col, limits in tree_limits.items():
                        if limits[model_index] == round_no:
                            margins_by_col[output_col][:, model_index] = margins
            arrays = {name: batch[name] for name in columns}
            for output_col, margins in margins_by_col.items():
                combined = np.hstack(
                    [
                        batch[output_col].flatten().to_numpy().reshape(num_rows, -1),
                        margins,
                    ]
                )
                offsets = np.arange(num_rows + 1) * combined.shape[1]
                arrays[output_col] = pa.ListArray.from_arrays(offsets, combined.ravel())
            yield pa.record_batch(arrays)

    return score_batches


def _make_staged_scorer(forests: Broadcast, features: Sequence[str]):
    def score_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            matrix = batch_to_matrix(batch, features)
            labels = batch["label"].to_numpy()
            for model_id, forest in forests.value.items():
                for round_no, margins in enumerate(forest.margins(matrix), start=1):
                    yield (model_id, round_no), margins, labels

    return score_batches


def _make_node_visit_counter(forests: Broadcast, features: Sequence[str]):
    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            matrix = batch_to_matrix(batch, features)
            for model_id, forest in forests.value.items():
                totals[model_id] = totals.get(model_id, 0) + forest.visits(matrix)
        for model_id, visits in totals.items():
            keys = forests.value[model_id].keys
            key_arrays = np.array(
                [np.full_like(keys, model_id), *np.divmod(keys, 1 << 32)], np.int32
            )
            yield pa.record_batch([*key_arrays, visits], [*_NODE_KEY, "visits"])

    return count_visits


def count_feature_splits(nodes: DataFrame, top_n: int = 50) -> DataFrame:
    """Return each model's ``top_n`` features by ``splits`` count, ranked from 1 in ``place``."""
    counts_df = aggregate(
        nodes.filter("NOT is_leaf"), ["model", "feature"], {"splits": "count(*)"}
    )
    rank_expr = f"row_number() {over_clause(['model'], 'splits DESC, feature')}"
    return with_columns(counts_df, {"place": rank_expr}).filter(f"place <= {top_n}")
