"""Feature scaling. Nulls are preserved, and constant columns are scaled to 0."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.aggregates import stddev_pop_expr, mean
from riskloom.functions.sql import (
    aggregate,
    with_columns,
    literal,
    select_columns,
    quoted,
)
from riskloom.functions.values import rescale
from riskloom.operators.lookup import lookup_join


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each column to z-scores using its mean and population standard deviation."""
    return _rescale(df, columns, lambda col: f"{mean(col)}, {stddev_pop_expr(col)}")


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min-max scale each column to the range [0, 1]."""
    return _rescale(df, columns, lambda col: f"min({col}), max({col}) - min({col})")


def _rescale(
    df: DataFrame, columns: Sequence[str], offset_and_scale_sql: Callable[[str], str]
) -> DataFrame:
    stats_df = df.selectExpr(
        *(f"struct({offset_and_scale_sql(quoted(name))})" for name in columns)
    )
    scaled_exprs = {
        name: rescale(name, literal(offset or 0.0), literal(scale or 0.0))
        for name, (offset, scale) in zip(columns, stats_df.first())
    }
    return with_columns(df, scaled_exprs)


def compute_stddevs(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's population standard deviation, using 1 for zero or null divisors."""
    stddevs = df.selectExpr(
        *(stddev_pop_expr(quoted(name)) for name in columns)
    ).first()
    return {name: stddev or 1.0 for name, stddev in zip(columns, stddevs)}


def compute_min_max(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Return the minimum (``least``) and maximum (``greatest``) of ``column`` for each group."""
    quoted_col = quoted(column)
    return aggregate(
        df,
        group_cols,
        {"least": f"min({quoted_col})", "greatest": f"max({quoted_col})"},
    )


def minmax_scale_by(
    df: DataFrame, column: str, group_cols: Sequence[str], min_max_df: DataFrame
) -> DataFrame:
    """Scale ``column`` to [0, 1] within each group, using the output of ``compute_min_max``."""
    scaled_expr = rescale(column, "least", "(greatest - least)")
    return select_columns(
        lookup_join(df, min_max_df, group_cols), df.columns, {column: scaled_expr}
    )
