"""Jobs that combine, partition, clean and scale the enterprise records."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.enterprise import AMOUNT_COLUMNS, CAPITAL_AND_TAX_COLUMNS, DERIVED_COLUMNS
from riskloom.features import (
    clean_amounts,
    deduplicate,
    derive_features,
    get_record_columns,
)
from riskloom.functions.sql import with_columns, select_columns
from riskloom.functions.values import finite_or_null
from riskloom.operators.duplicates import consistent_groups
from riskloom.operators.medians import fill_with_medians
from riskloom.operators.relational import (
    fill_constant,
    filter_by_keys,
    filter_labelled,
    join_records_to_labels,
)
from riskloom.operators.scaling import minmax_scale, standardize
from riskloom.session import materialize
from riskloom.sources.inputs import (
    read_enterprises,
    read_enterprises_with_labels,
    read_input,
    read_labelled,
    read_training,
)
from riskloom.sources.outputs import OutputPublisher


def stack_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the union of train rows (with labels) and test rows, partitioned by ``is_train``."""
    enterprises_df = clean_amounts(read_enterprises_with_labels(spark, data_dir))
    return OutputPublisher(spark, out_dir).publish(
        "enterprises", enterprises_df, ["is_train"]
    )


def labelled_rows_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to its training record, with the record's missing values filled with -1."""
    records_df = clean_amounts(read_input(spark, data_dir, "enterprise_train"))
    filled_df = fill_constant(records_df, get_record_columns(records_df))
    return join_records_to_labels(
        read_input(spark, data_dir, "train_labels"), filled_df
    )


def records_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records that need a label of 0 or 1 before a model can use them."""
    valid_labels_df = filter_labelled(read_input(spark, data_dir, "train_labels"))
    records_df = clean_amounts(read_input(spark, data_dir, "enterprise_train"))
    return filter_by_keys(records_df, valid_labels_df, "id", negate=True)


def split_by_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the enterprises partitioned by their role in capital imputation.

    A ``recipient`` lacks capital, a ``complete`` one has capital and all taxes and can be a donor,
    and the rest are ``partial``.
    """
    missing_count_expr = " + ".join(
        f"int({finite_or_null(name)} IS NULL)" for name in CAPITAL_AND_TAX_COLUMNS
    )
    subset_expr = f"""CASE WHEN {finite_or_null("capital")} IS NULL THEN 'recipient'
                      WHEN {missing_count_expr} = 0 THEN 'complete' ELSE 'partial' END"""
    tagged_df = with_columns(
        read_enterprises(spark, data_dir),
        {"missing_count": missing_count_expr, "subset": subset_expr},
    )
    published_df = OutputPublisher(spark, out_dir).publish(
        "by_completeness", tagged_df, ["subset"]
    )
    return select_columns(published_df, ("id", "is_train", "missing_count", "subset"))


def drop_negative_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the training rows, dropping negatives whose record is duplicated under another id."""
    deduplicated_df = deduplicate(read_training(spark, data_dir))
    published_df = OutputPublisher(spark, out_dir).publish(
        "train_deduplicated", deduplicated_df
    )
    return select_columns(published_df, ("id", "label", "group_size"))


def consistent_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate training records and drop groups with conflicting labels.

    Missing values are filled with -1 before records are compared.
    """
    labelled_df = clean_amounts(read_labelled(spark, data_dir))
    record_cols = get_record_columns(labelled_df)
    return consistent_groups(fill_constant(labelled_df, record_cols), record_cols)


def clean_and_derive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop duplicated negatives, impute capital and taxes with medians, then derive the ratios."""
    deduplicated_df = deduplicate(read_training(spark, data_dir))
    imputed_df = fill_with_medians(
        materialize(deduplicated_df.drop("group_size")), CAPITAL_AND_TAX_COLUMNS
    )
    published_df = OutputPublisher(spark, out_dir).publish(
        "train_cleaned", derive_features(imputed_df)
    )
    return select_columns(
        published_df, ("id", "label", *CAPITAL_AND_TAX_COLUMNS, *DERIVED_COLUMNS)
    )


def standardize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize capital and the taxes to z-scores over train and test combined."""
    enterprises_df = clean_amounts(read_enterprises(spark, data_dir))
    amounts_df = select_columns(
        enterprises_df, ("id", "is_train", *CAPITAL_AND_TAX_COLUMNS)
    )
    return standardize(amounts_df, CAPITAL_AND_TAX_COLUMNS)


def minmax_scale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every amount to [0, 1] over train and test combined."""
    amounts_df = select_columns(
        clean_amounts(read_enterprises(spark, data_dir)),
        ("id", "is_train", *AMOUNT_COLUMNS),
    )
    return minmax_scale(amounts_df, AMOUNT_COLUMNS)
