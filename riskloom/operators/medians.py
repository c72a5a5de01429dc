"""Exact and approximate medians over many columns, and median imputation."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    INFINITY,
    aggregate,
    with_columns,
    literal,
    select_columns,
    quoted,
)
from riskloom.functions.values import fill_null
from riskloom.operators.relational import limit_sketch_partitions, melt
from riskloom.operators.running import add_running_totals

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000
_QUANTILE_MARGIN = 3 / SKETCH_ACCURACY


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if the column has no non-null values.

    For an even count, the median is the mean of the two middle values. Spark's built-in exact
    median collects a whole column in one task. Instead, a quantile sketch first brackets the
    median, then a second pass counts the values on either side and ranks only those inside.
    """
    percentile_args = (
        f"array({0.5 - _QUANTILE_MARGIN}, {0.5 + _QUANTILE_MARGIN}), {SKETCH_ACCURACY}"
    )
    stats_df = limit_sketch_partitions(rows).selectExpr(
        *(
            f"struct(count({name}), percentile_approx(double({name}), {percentile_args}))"
            for name in map(quoted, columns)
        )
    )
    stats = stats_df.first()
    brackets = {
        name: bracket for name, (count, bracket) in zip(columns, stats) if count
    }
    max_candidates = sum(
        math.ceil(3 * _QUANTILE_MARGIN * count) + 4 for count, _ in stats
    )
    medians = _compute_bracketed_medians(rows, brackets, max_candidates)
    retry_cols = [name for name, median in medians.items() if not math.isfinite(median)]
    medians |= _compute_bracketed_medians(
        rows, dict.fromkeys(retry_cols, (-math.inf, math.inf)), None
    )
    return {name: medians.get(name) for name in columns}


def _compute_bracketed_medians(
    rows: DataFrame, brackets: Mapping[str, Sequence[float]], max_candidates: int | None
) -> dict[str, float]:
    """Compute medians after replacing values outside each column's bracket with +/- infinity.

    A non-finite result indicates that the bracket missed the median.
    """
    if not brackets:
        return {}
    bracket_exprs = {
        name: f"""CASE WHEN {quoted(name)} < {literal(low)} THEN -{INFINITY}
                       WHEN {quoted(name)} > {literal(high)} THEN {INFINITY}
                       ELSE {quoted(name)} END"""
        for name, (low, high) in brackets.items()
    }
    long_df = melt(
        select_columns(rows, (), bracket_exprs), (), list(brackets), "name", "value"
    )
    counts_df = aggregate(
        long_df.filter("value IS NOT NULL"), ["name", "value"], {"n": "count(*)"}
    )
    ranked_df = add_running_totals(
        counts_df, ["name"], "value", ["n"], at_most=max_candidates
    )
    middle_df = ranked_df.filter(
        "2 * n_so_far >= n_total AND 2 * (n_so_far - n) <= n_total"
    )
    medians_df = aggregate(
        middle_df, ["name"], {"median": "min(value) / 2 + max(value) / 2"}
    )
    return dict(medians_df.collect())


def approximate_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the approximate ``median`` and exact ``present`` and ``missing`` counts per column.

    The result has one row per ``column_name``.
    """
    summary_exprs = ", ".join(
        f"""struct({literal(name)} AS column_name, count({quoted(name)}) AS present,
                   count_if({quoted(name)} IS NULL) AS missing,
                   percentile_approx(double({quoted(name)}), 0.5, {SKETCH_ACCURACY}) AS median)"""
        for name in columns
    )
    summary_df = aggregate(
        limit_sketch_partitions(rows), (), {"columns": f"array({summary_exprs})"}
    )
    return summary_df.selectExpr("inline(columns)")


def fill_nulls(rows: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace each column's nulls with its value from ``fill_values``."""
    return with_columns(
        rows, {name: fill_null(name, value) for name, value in fill_values.items()}
    )


def fill_with_medians(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's nulls with its exact median."""
    return fill_nulls(rows, exact_medians(rows, columns))
