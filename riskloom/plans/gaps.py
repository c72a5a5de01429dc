"""Jobs that impute missing amounts with medians or k-nearest neighbours (KNN)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.enterprise import (
    AMOUNT_COLUMNS,
    CAPITAL_AND_TAX_COLUMNS,
    IMPUTATION_NEIGHBOURS,
    IMPUTATION_ORDER,
    TAX_COLUMNS,
)
from riskloom.features import ID_FOLD_EXPR, clean_amounts
from riskloom.functions.sql import aggregate, with_columns, literal, select_columns
from riskloom.functions.values import finite_or_null
from riskloom.operators.imputation import find_nearest_donors, impute, add_knn_estimates
from riskloom.operators.medians import (
    approximate_medians,
    exact_medians,
    fill_nulls,
    fill_with_medians,
)
from riskloom.operators.relational import drop_incomplete_rows
from riskloom.operators.scaling import compute_stddevs
from riskloom.session import materialize
from riskloom.sources.inputs import read_enterprises
from riskloom.sources.outputs import OutputPublisher


def _read_amounts(
    spark: SparkSession, data_dir: str, amounts: Sequence[str]
) -> DataFrame:
    finite_exprs = {name: finite_or_null(name) for name in amounts}
    return select_columns(
        read_enterprises(spark, data_dir), ("id", "is_train"), finite_exprs
    )


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each amount column with its exact median over train and test."""
    return fill_with_medians(
        _read_amounts(spark, data_dir, AMOUNT_COLUMNS), AMOUNT_COLUMNS
    )


def approx_fill_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish train and test imputed with approximate medians, and return the fill values."""
    publisher = OutputPublisher(spark, out_dir)
    enterprises_df = clean_amounts(read_enterprises(spark, data_dir))
    medians_df = approximate_medians(enterprises_df, AMOUNT_COLUMNS).withColumnRenamed(
        "median", "fill_value"
    )
    report_df = publisher.publish("fill_values", medians_df)
    fill_values = {row.column_name: row.fill_value for row in report_df.collect()}
    publisher.publish_apart("median_filled", fill_nulls(enterprises_df, fill_values))
    return report_df


def nearest_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest complete cases, by tax columns, for each enterprise with missing capital."""
    return find_nearest_donors(
        _read_amounts(spark, data_dir, CAPITAL_AND_TAX_COLUMNS),
        "capital",
        TAX_COLUMNS,
        IMPUTATION_NEIGHBOURS,
    )


def approx_nearest_donors(
    spark: SparkSession, data_dir: str, recall: float = 0.9
) -> DataFrame:
    """Find donors by approximate search, guaranteeing at least ``recall`` for each recipient."""
    amounts = _read_amounts(spark, data_dir, CAPITAL_AND_TAX_COLUMNS)
    return find_nearest_donors(
        amounts,
        "capital",
        TAX_COLUMNS,
        IMPUTATION_NEIGHBOURS,
        certain=math.ceil(recall * IMPUTATION_NEIGHBOURS),
    )


def _publish_imputed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    targets: Sequence[str],
) -> DataFrame:
    imputed_df = impute(
        read_enterprises(spark, data_dir),
        targets,
        CAPITAL_AND_TAX_COLUMNS,
        IMPUTATION_NEIGHBOURS,
    )
    materialized_df = materialize(imputed_df)
    OutputPublisher(spark, out_dir).publish_apart(name, materialized_df.drop("imputed"))
    return materialized_df


def knn_impute_capital(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish train and test with missing capital imputed by KNN on the tax columns."""
    imputed_df = _publish_imputed(
        spark, data_dir, out_dir, "capital_imputed", ["capital"]
    )
    return select_columns(
        imputed_df, ("id", "is_train", "capital"), {"imputed": "imputed > 0"}
    )


def knn_impute_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish train and test with capital and each tax imputed in turn by KNN on the other five."""
    imputed_df = _publish_imputed(
        spark, data_dir, out_dir, "all_imputed", IMPUTATION_ORDER
    )
    return select_columns(
        imputed_df, ("id", "is_train", *CAPITAL_AND_TAX_COLUMNS, "imputed")
    )


def knn_impute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE and RMSE of KNN and median imputation of capital on a held-out fold."""
    complete_df = drop_incomplete_rows(
        _read_amounts(spark, data_dir, CAPITAL_AND_TAX_COLUMNS), CAPITAL_AND_TAX_COLUMNS
    )
    holdout_df = complete_df.filter(f"{ID_FOLD_EXPR} = 0")
    donors_df = complete_df.filter(f"{ID_FOLD_EXPR} <> 0")
    estimates_df = add_knn_estimates(
        holdout_df,
        donors_df,
        "capital",
        compute_stddevs(donors_df, TAX_COLUMNS),
        IMPUTATION_NEIGHBOURS,
    )
    estimate_exprs = {
        "knn": "estimate",
        "median": literal(exact_medians(donors_df, ["capital"])["capital"]),
    }
    errors_df = with_columns(
        estimates_df,
        {method: f"{expr} - capital" for method, expr in estimate_exprs.items()},
    )
    metric_structs = ", ".join(
        f"""struct('{method}' AS method, count(*) AS held_out, avg(abs({method})) AS mae,
                   sqrt(avg({method} * {method})) AS rmse)"""
        for method in estimate_exprs
    )
    return aggregate(errors_df, (), {"methods": f"array({metric_structs})"}).selectExpr(
        "inline(methods)"
    )
