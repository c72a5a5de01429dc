"""Jobs that evaluate a completed grid search from its stored out-of-fold predictions.

Each grid ``cell`` is one hyperparameter combination.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.boosting.params import DEFAULT_GRID_ID, PARAM_GRID_AXES
from riskloom.boosting.search import rank_cells
from riskloom.enterprise import BLEND_WEIGHTS
from riskloom.features import cast_to_categorical
from riskloom.functions.sql import aggregate, with_columns, select_columns
from riskloom.functions.values import is_finite, weighted_sum
from riskloom.operators.relational import (
    join_labels,
    nullify_non_finite,
    filter_labelled,
    melt,
)
from riskloom.operators.roc import approximate_auc, roc_auc, roc_points
from riskloom.operators.running import repartition_by_size
from riskloom.sources.inputs import read_input


def _count_predictions(spark: SparkSession, data_dir: str) -> int:
    return read_input(spark, data_dir, "fold_scores").count()


def _dedupe_and_join_labels(
    spark: SparkSession, data_dir: str, predictions: DataFrame
) -> DataFrame:
    """Join predictions to their labels, deduplicating first to avoid skew on the join key."""
    partitioned_df = repartition_by_size(
        predictions, ["id"], _count_predictions(spark, data_dir)
    )
    return join_labels(
        partitioned_df.distinct(), read_input(spark, data_dir, "train_labels")
    )


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct predictions that have a finite score and a valid label."""
    predictions = read_input(spark, data_dir, "fold_scores").filter(is_finite("score"))
    scores_df = select_columns(predictions, ("id", "cell", "score"))
    return filter_labelled(_dedupe_and_join_labels(spark, data_dir, scores_df))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each grid cell's ROC curve, with the folds pooled."""
    return roc_points(_read_valid_predictions(spark, data_dir), ["cell"])


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per grid cell and fold; null unless both classes have valid scores."""
    predictions = nullify_non_finite(
        read_input(spark, data_dir, "fold_scores"), ["score"]
    ).distinct()
    joined_df = _dedupe_and_join_labels(spark, data_dir, predictions)
    return roc_auc(
        joined_df, ["cell", "fold"], size=_count_predictions(spark, data_dir)
    )


def best_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fold AUCs of each grid cell and flag the best cell."""
    return rank_cells(fold_auc(spark, data_dir), PARAM_GRID_AXES, tolerance=1e-12)


def auc_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC per grid cell and industry."""
    industry_df = select_columns(
        read_input(spark, data_dir, "enterprise_train"), ("id", "industry_code")
    )
    joined_df = _read_valid_predictions(spark, data_dir).join(
        cast_to_categorical(industry_df, ["industry_code"]), "id"
    )
    return roc_auc(
        joined_df, ["cell", "industry_code"], size=_count_predictions(spark, data_dir)
    )


def blend_auc_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUCs of the default grid cell, each other cell and their blend on shared ids."""
    predictions = _read_valid_predictions(spark, data_dir)
    base_df = predictions.filter(f"cell = {DEFAULT_GRID_ID}").selectExpr(
        "id", "score AS base"
    )
    other_df = predictions.filter(f"cell <> {DEFAULT_GRID_ID}").withColumnRenamed(
        "score", "other"
    )
    weights = dict(zip(("base", "other"), BLEND_WEIGHTS))
    blended_df = with_columns(
        other_df.join(base_df, "id"), {"blend": weighted_sum(weights)}
    )
    score_cols = ("base", "other", "blend")
    scores_df = melt(blended_df, ["cell", "label"], score_cols, "kind", "score")
    auc_df = roc_auc(
        scores_df,
        ["cell", "kind"],
        size=len(score_cols) * _count_predictions(spark, data_dir),
    )
    pivot_exprs = {
        f"auc_{kind}": f"max(auc) FILTER (WHERE kind = '{kind}')" for kind in score_cols
    }
    return aggregate(
        auc_df, ["cell"], {"n": "max(positives + negatives)"} | pivot_exprs
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grid cell's AUC from quantile sketches, without sorting the scores."""
    return approximate_auc(_read_valid_predictions(spark, data_dir), ["cell"])
