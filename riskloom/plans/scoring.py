"""Jobs that score enterprises with saved models. Infinite amounts are treated as missing."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.boosting.forest import ModelCollection, sigmoid_expr, count_feature_splits
from riskloom.boosting.params import MAIN_PARAMS
from riskloom.boosting.search import with_mean_auc
from riskloom.enterprise import AMOUNT_COLUMNS
from riskloom.features import clean_amounts
from riskloom.functions.sql import aggregate, format_literals, select_columns
from riskloom.operators.relational import get_latest_records
from riskloom.session import materialize
from riskloom.sources.deliveries import validate_lines, get_rejected_lines
from riskloom.sources.inputs import read_input, read_labelled
from riskloom.sources.outputs import OutputPublisher


def read_models(spark: SparkSession, data_dir: str) -> ModelCollection:
    """Load the saved models from the ``tree_nodes`` input table."""
    return ModelCollection(read_input(spark, data_dir, "tree_nodes"))


def saved_model_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    early_rounds: int = 20,
) -> DataFrame:
    """Publish each saved model's test scores, using all trees and the first ``early_rounds``."""
    models = read_models(spark, data_dir)
    tree_limits = {
        "whole": models.trees,
        "early": dict.fromkeys(models.names, early_rounds),
    }
    margins_df = models.margins(
        clean_amounts(read_input(spark, data_dir, "enterprise_test")),
        ["id"],
        tree_limits,
    )
    scores_df = margins_df.selectExpr(
        "id", "early", "posexplode(whole) AS (place, margin)"
    ).selectExpr(
        "id",
        f"int(array({format_literals(models.names)})[place]) AS model",
        "margin",
        f"{sigmoid_expr('margin')} AS score",
        f"{sigmoid_expr('early[place]')} AS score_early",
    )
    return OutputPublisher(spark, out_dir).publish("model_scores", scores_df)


def validation_auc_by_round(
    spark: SparkSession, data_dir: str, patience: int = MAIN_PARAMS.patience
) -> DataFrame:
    """Compute each saved model's AUC per boosting round to find its early stopping point."""
    labelled_df = clean_amounts(read_labelled(spark, data_dir))
    return read_models(spark, data_dir).auc_by_round(labelled_df, patience)


def saved_ensemble_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patience: int = MAIN_PARAMS.patience,
) -> DataFrame:
    """Truncate each saved model at its best round and publish the mean of the scaled test scores.

    Each model's best round and validation AUC, and the mean AUC, are published as ``saved_members``.
    """
    publisher = OutputPublisher(spark, out_dir)
    models = read_models(spark, data_dir)
    auc_history_df = models.auc_by_round(
        clean_amounts(read_labelled(spark, data_dir)), patience
    )
    best_rounds_df = aggregate(
        auc_history_df, ["model"], {"best_round": "max(best_round)", "auc": "max(auc)"}
    )
    members_df = publisher.publish(
        "saved_members", with_mean_auc(materialize(best_rounds_df))
    )
    tree_limits = {row.model: row.best_round for row in members_df.collect()}
    scores_df = models.scaled_mean(
        clean_amounts(read_input(spark, data_dir, "enterprise_test")), tree_limits
    )
    return publisher.publish_scores("submission", scores_df)


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved model by split count."""
    return count_feature_splits(read_input(spark, data_dir, "tree_nodes"))


def score_delivered_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each enterprise from its latest valid CSV line, and quarantine the invalid lines."""
    publisher = OutputPublisher(spark, out_dir)
    models = read_models(spark, data_dir)
    lines_df = read_input(spark, data_dir, "csv_lines").filter("line_no <> 1")
    validated_df = materialize(validate_lines(lines_df))
    publisher.publish("rejected_lines", get_rejected_lines(validated_df))
    accepted_df = select_columns(
        validated_df.filter("reason IS NULL"),
        ("id", "file_name", "line_no", *AMOUNT_COLUMNS),
    )
    latest_df = get_latest_records(accepted_df, "id", ("file_name", "line_no"))
    scores_df = models.mean_probability(latest_df, ["id"], "label")
    return publisher.publish_scores("delivered_scores", scores_df)
