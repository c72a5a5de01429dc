"""Jobs for categorical encoding, supervised binning and building the feature table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import features
from riskloom.enterprise import (
    AMOUNT_COLUMNS,
    CODE_COLUMNS,
    MAX_BINS,
    MIN_BIN_ROWS,
    TEXT_COLUMNS,
)
from riskloom.features import (
    cast_to_categorical,
    clean_amounts,
    derive_features,
    fit_enterprise_scorecard,
    prepare_scorecard_inputs,
)
from riskloom.functions.sql import aggregate, with_columns, select_columns
from riskloom.operators import binning, encoding
from riskloom.operators.encoding import (
    WOE_STATISTICS,
    count_classes_by_category,
    add_woe_statistics,
)
from riskloom.operators.relational import filter_labelled, melt, union_all
from riskloom.operators.scorecard import Scorecard
from riskloom.session import materialize
from riskloom.sources.inputs import (
    read_enterprises,
    read_enterprises_with_labels,
    read_input,
    read_labelled,
)
from riskloom.sources.outputs import OutputPublisher

_AMOUNT_BIN_CAPS = dict.fromkeys(AMOUNT_COLUMNS, MAX_BINS)
_WOE_COLUMNS = tuple(f"{name}_woe" for name in TEXT_COLUMNS)


def _read_scorecard_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs_df = prepare_scorecard_inputs(
        derive_features(read_enterprises_with_labels(spark, data_dir))
    )
    return select_columns(inputs_df, ("id", "is_train", "label", *TEXT_COLUMNS))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each code with its index in the sorted distinct codes of train and test combined."""
    codes_df = select_columns(
        read_enterprises(spark, data_dir), ("id", "is_train", *CODE_COLUMNS)
    )
    return encoding.label_encode(
        cast_to_categorical(codes_df, CODE_COLUMNS), CODE_COLUMNS
    )


def category_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and weight of evidence (WoE) for each code value."""
    codes_df = select_columns(read_labelled(spark, data_dir), ("label", *CODE_COLUMNS))
    return add_woe_statistics(
        count_classes_by_category(
            cast_to_categorical(codes_df, CODE_COLUMNS), CODE_COLUMNS
        )
    )


def tree_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit supervised bins for the code columns, the scope count and the time columns."""
    return fit_enterprise_scorecard(_read_scorecard_inputs(spark, data_dir)).table()


def binned_woe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the scorecard's WoE statistics and test row count for each bin."""
    inputs_df = _read_scorecard_inputs(spark, data_dir)
    scorecard = fit_enterprise_scorecard(inputs_df)
    test_bins_df = melt(
        scorecard.assign(inputs_df.filter("NOT is_train")),
        (),
        TEXT_COLUMNS,
        "feature",
        "bin",
    )
    test_counts_df = aggregate(
        test_bins_df, ["feature", "bin"], {"test_rows": "count(*)"}
    )
    woe_df = add_woe_statistics(scorecard.table(), few_values=True)
    bin_stats_df = select_columns(
        woe_df.join(test_counts_df, ["feature", "bin"], "left"),
        ("feature", "bin", "positives", "negatives", "test_rows", *WOE_STATISTICS),
        {"test_rows": "coalesce(test_rows, 0)"},
    )
    return OutputPublisher(spark, out_dir).publish("bin_statistics", bin_stats_df)


def feature_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the binned features by in-sample AUC and total information value."""
    return fit_enterprise_scorecard(_read_scorecard_inputs(spark, data_dir)).strength()


def tree_bins_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exact supervised bins for the amount columns, regardless of their cardinality."""
    labelled_df = clean_amounts(read_labelled(spark, data_dir))
    return binning.build_bin_table(
        spark, binning.tree_bins(labelled_df, _AMOUNT_BIN_CAPS, MIN_BIN_ROWS)
    )


def approx_tree_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate supervised bins for the amount columns from fixed-size quantile summaries."""
    labelled_df = clean_amounts(read_labelled(spark, data_dir))
    return binning.build_bin_table(
        spark,
        binning.approximate_tree_bins(labelled_df, _AMOUNT_BIN_CAPS, MIN_BIN_ROWS),
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feature table: amounts, ratios, bin statistics and year-over-year changes.

    The fitted ``scorecard`` is saved alongside it so the same features can be built for new data.
    """
    publisher = OutputPublisher(spark, out_dir)
    inputs_df = prepare_scorecard_inputs(
        derive_features(read_enterprises_with_labels(spark, data_dir))
    )
    scorecard = fit_enterprise_scorecard(inputs_df)
    scorecard.save(publisher.path("scorecard"))
    return publisher.publish(
        "features", features.build_model_features(inputs_df, scorecard)
    )


def encode_filings(filings_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """WoE-encode each filing and count its categorical values that were unseen during fitting."""
    inputs_df = select_columns(
        prepare_scorecard_inputs(derive_features(filings_df)),
        ("filing_id", "id", *TEXT_COLUMNS),
    ).distinct()
    unseen_count_expr = " + ".join(f"int({name} IS NULL)" for name in TEXT_COLUMNS)
    binned_df = with_columns(
        scorecard.assign_seen(inputs_df), {"unseen": unseen_count_expr}
    )
    encoded_df = scorecard.describe(binned_df, ["woe"])
    return select_columns(encoded_df, ("filing_id", "id", *_WOE_COLUMNS, "unseen"))


def encode_new_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the fitted scorecard, reload it and encode new filings without refitting."""
    path = OutputPublisher(spark, out_dir).path("scorecard")
    fit_enterprise_scorecard(_read_scorecard_inputs(spark, data_dir)).save(path)
    filings_df = read_input(spark, data_dir, "enterprise_filings")
    return encode_filings(filings_df, Scorecard.load(spark, path))


def woe_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled row with a scorecard fitted on other folds to avoid target leakage."""
    inputs_df = materialize(_read_scorecard_inputs(spark, data_dir))
    folds_df = select_columns(
        filter_labelled(inputs_df),
        ("id", "label", *TEXT_COLUMNS),
        {"fold": features.ID_FOLD_EXPR},
    )
    return union_all(
        scorecard.encode(folds_df.filter(f"fold = {fold}"), ["woe"])
        for fold, scorecard in enumerate(features.fit_out_of_fold_scorecards(inputs_df))
    )
