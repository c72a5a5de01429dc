"""Tests for the gradient boosting engine on small synthetic datasets."""

import math
from dataclasses import replace

import numpy as np
import pytest
from riskloom.boosting.forest import NODE_SCHEMA, ModelCollection
from riskloom.boosting.params import (
    DEFAULT_GRID_ID,
    PARAM_GRID_AXES,
    BoostParams,
    build_param_grid,
)
from riskloom.session import create_small_df
from tests.brute_force import auc

FEATURES = ("a", "b", "c/d", "empty")
BASE_PARAMS = BoostParams(
    max_rounds=3,
    patience=None,
    learning_rate=0.4,
    max_depth=3,
    tree_feature_share=1.0,
    level_feature_share=1.0,
)
HOLDOUT_CONDITION = "id % 4 = 0"


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(7)
    values = rng.integers(0, 12, (900, 4)).astype(float)
    values[rng.random(900) < 0.2, 0] = math.nan
    values[rng.random(900) < 0.1, 1] = math.inf
    values[rng.random(900) < 0.1, 1] = -math.inf
    values[rng.random(900) < 0.1, 1] = math.nan
    values[:, 3] = math.nan
    logits = (
        2.0 * np.isnan(values[:, 0])
        + 1.5 * (values[:, 1] > 11)
        + 0.25 * values[:, 2]
        - 2.5
    )
    return values, (rng.random(900) < 1 / (1 + np.exp(-logits))).astype(int)


@pytest.fixture(scope="module")
def table(spark, sample):
    values, labels = sample
    rows = [
        (row_id, int(label), *features)
        for row_id, (label, features) in enumerate(zip(labels, values))
    ]
    rows += [(-1, None, 1.0, 1.0, 1.0, None), (-2, -1, None, None, None, None)]
    feature_schema = ", ".join(f"`{name}` DOUBLE" for name in FEATURES)
    return create_small_df(spark, rows, f"id BIGINT, label INT, {feature_schema}")


def collect_margins(model, df):
    nodes = ((0, *node) for node in model.nodes())
    models = ModelCollection(
        create_small_df(df.sparkSession, nodes, f"model INT, {NODE_SCHEMA}")
    )
    scored_df = models.margins(df.filter("id >= 0"), ["id"], {"margins": models.trees})
    return np.array([margins[0] for _, margins in sorted(scored_df.collect())])


def brute_force_margins(values, labels, train_mask, params):
    """Compute reference margins by trying every threshold of every feature on the unbinned rows."""

    def node_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.l2)

    def is_valid_child(mask):
        has_min_rows = (mask & train_mask).sum() >= max(1, params.min_leaf_rows)
        return has_min_rows and hessians[mask].sum() >= params.min_child_weight

    def grow_tree(mask, remaining_depth):
        left_masks = [
            mask & ((column <= threshold) | (np.isnan(column) & missing_left))
            for missing_left in (False, True)
            for column in values.T
            for threshold in np.unique(column[~np.isnan(column)])
        ]
        left_masks = [
            left
            for left in left_masks
            if remaining_depth and is_valid_child(left) and is_valid_child(mask & ~left)
        ]
        gains = [
            node_score(left) + node_score(mask & ~left) - node_score(mask)
            for left in left_masks
        ]
        if not gains or max(gains) <= 1e-6:
            return mask * -gradients[mask].sum() / (hessians[mask].sum() + params.l2)
        left = left_masks[np.argmax(np.round(gains, 9))]
        return grow_tree(left, remaining_depth - 1) + grow_tree(
            mask & ~left, remaining_depth - 1
        )

    margins = np.zeros(len(labels))
    for _ in range(params.max_rounds):
        probs = 1 / (1 + np.exp(-margins))
        gradients, hessians = (probs - labels) * train_mask, probs * (
            1 - probs
        ) * train_mask
        margins += params.learning_rate * grow_tree(
            np.ones(len(labels), bool), params.max_depth
        )
    return margins


def make_stumps(spark, signs):
    nodes = []
    for tree_id, sign in enumerate(signs, start=1):
        nodes.append((1, tree_id, 0, False, "x", float(tree_id), False, 1, 2, 0.0))
        nodes += [
            (1, tree_id, node_id, True, "", 0.0, False, -1, -1, sign * (node_id - 1.5))
            for node_id in (1, 2)
        ]
    return create_small_df(spark, nodes, f"model INT, {NODE_SCHEMA}")


def test_auc_by_round_applies_early_stopping(spark):
    df = spark.range(10).selectExpr("double(id) AS x", "int(id >= 5) AS label")
    history_df = ModelCollection(make_stumps(spark, [1, 1, 0, 0, 1])).auc_by_round(
        df, patience=2
    )
    expected = [(1, 0.6, 1), (2, 0.7, 2), (3, 0.7, 2), (4, 0.7, 2)]
    assert sorted(history_df.drop("model").collect()) == expected


def test_scoring_rejects_missing_features_and_malformed_trees(spark):
    with pytest.raises(ValueError, match="absent: x"):
        ModelCollection(make_stumps(spark, [1])).mean_probability(
            spark.range(1), ["id"], "score"
        )
    df = spark.range(1).selectExpr("id", "1D AS x")
    with pytest.raises(ValueError, match="lacks"):
        ModelCollection(make_stumps(spark, [1]).filter("node <> 2")).mean_probability(
            df, ["id"], "score"
        )


def test_param_grid_is_one_indexed_and_last_axis_varies_fastest():
    param_grid = build_param_grid(PARAM_GRID_AXES)
    assert list(param_grid) == list(range(1, 37))
    assert param_grid[2] == {"max_bin": 60, "learning_rate": 0.008, "l2": 1.0}
    assert param_grid[DEFAULT_GRID_ID] == {
        "max_bin": 70,
        "learning_rate": 0.01,
        "l2": 2.0,
    }


def test_validation_error_lists_invalid_params():
    with pytest.raises(ValueError, match="max_bin.*tree_feature_share"):
        BoostParams(max_bin=300, tree_feature_share=0)
