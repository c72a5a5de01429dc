"""Feature screening and selection jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom import enterprise
from riskloom.enterprise import AMOUNT_COLUMNS, DERIVED_COLUMNS, SCREENING_COLUMNS
from riskloom.features import cast_to_categorical, derive_features, get_feature_columns
from riskloom.functions.sql import INFINITY, aggregate, literal, select_columns
from riskloom.operators import correlation, selection
from riskloom.operators.many_aucs import compute_column_aucs
from riskloom.operators.relational import (
    fill_constant,
    filter_labelled,
    melt,
    project_columns,
    join_records_to_labels,
    union_all,
)
from riskloom.operators.scorecard import Scorecard, fit_scorecard
from riskloom.plans.scorecards import build_feature_table
from riskloom.session import create_small_df
from riskloom.sources.inputs import read_enterprises, read_input, read_labelled
from riskloom.sources.outputs import OutputPublisher


def _run_screening(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scorecard, DataFrame]:
    """Return the labelled categorical data, its coarse-binned scorecard and the screening report."""
    train_df = select_columns(
        read_input(spark, data_dir, "enterprise_train"), ("id", *SCREENING_COLUMNS)
    )
    labels_df = filter_labelled(read_input(spark, data_dir, "train_labels"))
    labelled_df = cast_to_categorical(
        join_records_to_labels(labels_df, fill_constant(train_df, SCREENING_COLUMNS)),
        SCREENING_COLUMNS,
    )
    max_bins = dict.fromkeys(SCREENING_COLUMNS, enterprise.SCREENING_BINS)
    scorecard = fit_scorecard(
        labelled_df, max_bins, enterprise.SCREENING_MIN_BIN_FRACTION
    )
    keep_expr = {
        "keep": f"(auc > {literal(enterprise.SCREENING_AUC_THRESHOLD)}) IS TRUE"
    }
    return (
        labelled_df,
        scorecard,
        select_columns(scorecard.strength(), ("feature", "bins", "auc"), keep_expr),
    )


def screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit supervised bins for code and raw time columns, and flag those above the AUC threshold."""
    _, _, report_df = _run_screening(spark, data_dir)
    return report_df


def risk_rank_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace each feature that passes screening with the risk rank of its bin.

    Features that fail are omitted from the published table and are null in the returned DataFrame.
    """
    labelled_df, scorecard, report_df = _run_screening(spark, data_dir)
    dropped_features = {row.feature for row in report_df.filter("NOT keep").collect()}
    selected_bins = {
        name: bins
        for name, bins in scorecard.bins.items()
        if name not in dropped_features
    }
    ranked_df = replace(scorecard, bins=selected_bins).rank_by_risk(
        project_columns(labelled_df, drop=dropped_features)
    )
    published_df = OutputPublisher(spark, out_dir).publish("risk_ranks", ranked_df)
    return select_columns(
        published_df, labelled_df.columns, dict.fromkeys(dropped_features, "int(NULL)")
    )


def derived_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC and the null and infinite counts of each amount and ratio."""
    feature_columns = (*AMOUNT_COLUMNS, *DERIVED_COLUMNS)
    features_df = derive_features(read_labelled(spark, data_dir))
    invalid_count_exprs = {
        "null_rows": "count_if(score IS NULL)",
        "infinite_rows": f"count_if(abs(score) = {INFINITY})",
    }
    metric_dfs = [
        create_small_df(spark, zip(feature_columns), "feature STRING"),
        aggregate(
            melt(features_df, (), feature_columns, "feature", "score"),
            ["feature"],
            invalid_count_exprs,
        ),
        compute_column_aucs(features_df, feature_columns),
    ]
    count_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in (*invalid_count_exprs, "positives", "negatives")
    }
    return aggregate(
        union_all(metric_dfs), ["feature"], count_exprs | {"auc": "max(auc)"}
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of amount columns over the training rows where both are present."""
    correlations_df = correlation.pearson_matrix(
        read_input(spark, data_dir, "enterprise_train"), AMOUNT_COLUMNS
    )
    return select_columns(correlations_df, ("column_x", "column_y", "n", "r"))


def low_variance_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish train and test without amounts that have low variance in both; return the report."""
    publisher = OutputPublisher(spark, out_dir)
    enterprises_df = read_enterprises(spark, data_dir)
    report_df = publisher.publish(
        "variance_report", selection.low_variance_report(enterprises_df, AMOUNT_COLUMNS)
    )
    selected_df = project_columns(
        enterprises_df, drop=selection.get_dropped_columns(report_df)
    )
    publisher.publish_apart("varied", selected_df)
    return report_df


def collinear_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the training table without amounts collinear with an earlier one; return the report."""
    publisher = OutputPublisher(spark, out_dir)
    train_df = read_input(spark, data_dir, "enterprise_train")
    report_df = publisher.publish(
        "collinearity_report", selection.collinearity_report(train_df, AMOUNT_COLUMNS)
    )
    selected_df = project_columns(
        train_df, drop=selection.get_dropped_columns(report_df)
    )
    publisher.publish("independent_train", selected_df)
    return report_df


def select_model_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the train and test feature tables without low-variance and collinear features.

    Returns the selection outcome for every feature.
    """
    publisher = OutputPublisher(spark, out_dir)
    features_df = build_feature_table(spark, data_dir, publisher.folder)
    outcomes = selection.select_features(features_df, get_feature_columns(features_df))
    dropped_features = [name for name, outcome in outcomes.items() if outcome != "kept"]
    publisher.publish_apart(
        "selected", project_columns(features_df, drop=dropped_features)
    )
    return create_small_df(spark, outcomes.items(), "feature STRING, outcome STRING")
