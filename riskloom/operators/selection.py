"""Feature selection: detect low-variance and collinear features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import INFINITY, aggregate, literal, select_columns
from riskloom.functions.values import is_finite
from riskloom.operators.correlation import pearson_matrix
from riskloom.operators.relational import melt
from riskloom.session import create_small_df

VARIANCE_LIMIT = 0.01
CORRELATION_LIMIT = 0.95


def low_variance_report(
    df: DataFrame, columns: Sequence[str], threshold: float = VARIANCE_LIMIT
) -> DataFrame:
    """Report each column's train and test standard deviation after min-max scaling.

    ``df`` is the union of train and test. A column is ``dropped`` if both values are at most
    ``threshold``. Scaling only divides the standard deviation by the column's range, so one pass is
    enough.
    """
    long_df = melt(df, ["is_train"], columns, "column_name", "value").filter(
        is_finite("value")
    )
    range_expr = f"IF(max(value) > min(value), max(value) - min(value), {INFINITY})"
    stddev_df = aggregate(
        long_df,
        ["column_name"],
        {
            "std_train": f"stddev_pop(value) FILTER (WHERE is_train) / {range_expr}",
            "std_test": f"stddev_pop(value) FILTER (WHERE NOT is_train) / {range_expr}",
        },
    )
    columns_df = create_small_df(df.sparkSession, zip(columns), "column_name STRING")
    dropped_expr = f"(std_train <= {literal(threshold)} AND std_test <= {literal(threshold)}) IS TRUE"
    return columns_df.join(stddev_df, "column_name", "left").selectExpr(
        "*", f"{dropped_expr} AS dropped"
    )


def collinearity_report(
    df: DataFrame, columns: Sequence[str], threshold: float = CORRELATION_LIMIT
) -> DataFrame:
    """Report each column's maximum absolute correlation with any earlier column, dropped or not.

    A column is ``dropped`` if that exceeds ``threshold``; its ``partner`` is the first earlier
    column above the threshold.
    """
    correlations_df = select_columns(
        pearson_matrix(df, columns),
        ("x", "column_x"),
        {"column_name": "column_y", "strength": "IF(x < y, abs(r), NULL)"},
    )
    agg_exprs = {
        "max_abs_r": "max(strength)",
        "partner": f"min_by(column_x, x) FILTER (WHERE strength > {literal(threshold)})",
    }
    report_df = aggregate(correlations_df, ["column_name"], agg_exprs)
    return report_df.selectExpr("*", "partner IS NOT NULL AS dropped")


def get_dropped_columns(report_df: DataFrame) -> set[str]:
    """Return the names of the columns that a report flags as ``dropped``."""
    return {row.column_name for row in report_df.filter("dropped").collect()}


def select_features(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Classify each column of a train/test union as ``low_variance``, ``collinear`` or ``kept``.

    Collinearity is measured on the train rows, among the columns that pass the variance filter,
    sorted by name.
    """
    low_variance_cols = get_dropped_columns(low_variance_report(df, columns))
    outcomes = dict.fromkeys(columns, "kept") | dict.fromkeys(
        low_variance_cols, "low_variance"
    )
    if candidate_cols := sorted(set(columns) - low_variance_cols):
        collinear_cols = get_dropped_columns(
            collinearity_report(df.filter("is_train"), candidate_cols)
        )
        outcomes |= dict.fromkeys(collinear_cols, "collinear")
    return outcomes
