"""Categorical encoding: lexicographic label encoding and weight of evidence (WoE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate, with_columns, select_columns, over_clause
from riskloom.operators.lookup import lookup_join, lookup_values
from riskloom.operators.relational import filter_labelled, melt
from riskloom.operators.roc import count_classes
from riskloom.operators.running import add_running_totals
from riskloom.session import materialize

WOE_STATISTICS = ("efficiency", "rate", "woe", "iv")


def build_label_index(categories_df: DataFrame) -> DataFrame:
    """Materialize distinct ``(feature, text)`` rows with a 0-based ``number`` in code point order."""
    ranked_df = add_running_totals(
        categories_df.selectExpr("*", "1 AS one"), ["feature"], "text", ["one"]
    )
    return materialize(
        select_columns(ranked_df, categories_df.columns, {"number": "one_so_far - 1"})
    )


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each string with its index in the column's sorted distinct values; nulls are kept."""
    categories_df = (
        melt(df, (), columns, "feature", "text").filter("text IS NOT NULL").distinct()
    )
    output_cols = {name: f"_number_{i}" for i, name in enumerate(columns)}
    encoded_df = lookup_values(
        df, build_label_index(categories_df), "number", output_cols
    )
    return select_columns(
        encoded_df,
        df.columns,
        {name: f"int({output_col})" for name, output_col in output_cols.items()},
    )


def count_classes_by_category(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return class counts per ``feature`` and ``feature_value`` over the labelled rows."""
    long_df = melt(filter_labelled(df), ["label"], columns, "feature", "feature_value")
    return count_classes(long_df, ["feature", "feature_value"])


def add_woe_statistics(counts: DataFrame, few_values: bool = False) -> DataFrame:
    """Add the ``WOE_STATISTICS`` columns to class counts with one row per ``feature`` and value.

    Add-one smoothing is applied to both counts to keep the WoE finite. With P and N as a value's
    percentage of its feature's positives and negatives, ``efficiency`` is P - N, ``woe`` is
    ln(P / N), ``iv`` is their product, and ``rate`` is the value's own positive rate.

    Set ``few_values`` for binned features, whose values are guaranteed to fit in a single task.
    """
    total_exprs = {
        "_positives": "sum(positives + 1)",
        "_negatives": "sum(negatives + 1)",
    }
    if few_values:
        feature_window = over_clause(["feature"])
        with_totals_df = with_columns(
            counts,
            {name: f"{expr} {feature_window}" for name, expr in total_exprs.items()},
        )
    else:
        counts = materialize(counts)
        with_totals_df = lookup_join(
            counts, aggregate(counts, ["feature"], total_exprs), ["feature"]
        )
    positive_pct = "100 * (positives + 1) / _positives"
    negative_pct = "100 * (negatives + 1) / _negatives"
    efficiency = f"({positive_pct} - {negative_pct})"
    woe = f"ln(({positive_pct}) / ({negative_pct}))"
    rate = "(positives + 1) / (positives + negatives + 2)"
    stat_exprs = (efficiency, rate, woe, f"{woe} * {efficiency}")
    return select_columns(
        with_totals_df, counts.columns, dict(zip(WOE_STATISTICS, stat_exprs))
    )
