"""ROC curves and the area under them (AUC), for any number of groups of any size.

The AUC is the probability that a random positive scores higher than a random negative, with ties
counted as half. It is null for a group that is missing either class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    INFINITY,
    aggregate,
    array_literal,
    select_columns,
    quoted,
    over_clause,
)
from riskloom.functions.values import bucketize
from riskloom.operators import running
from riskloom.operators.relational import limit_sketch_partitions
from riskloom.operators.running import (
    repartition_by_size,
    compute_range_boundaries,
    add_running_totals,
)
from riskloom.session import materialize

CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}
CLASS_SUMS = {"positives": "sum(positives)", "negatives": "sum(negatives)"}

SUMMARY_QUANTILES = 500
_SUMMARY_ACCURACY = 2000


def count_classes(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` (label 1) and ``negatives`` (label 0) per group, including zeros."""
    return aggregate(rows, group_cols, CLASS_COUNTS)


def _valid_score_condition(score: str) -> str:
    return f"label IN (0, 1) AND {quoted(score)} <= {INFINITY}"


def roc_points(
    rows: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return true and false positive counts and rates with each distinct score as ``threshold``.

    Rows scoring at or above the threshold are treated as predicted positive.
    """
    valid_df = rows.filter(_valid_score_condition(score))
    counts = count_classes(valid_df, [*group_cols, score])
    return select_columns(
        add_running_totals(
            counts, group_cols, score, ["positives", "negatives"], descending=True
        ),
        group_cols,
        {
            "threshold": quoted(score),
            "true_positives": "positives_so_far",
            "false_positives": "negatives_so_far",
            "tpr": "try_divide(positives_so_far, positives_total)",
            "fpr": "try_divide(negatives_so_far, negatives_total)",
        },
    )


def roc_auc(
    rows: DataFrame, group_cols: Sequence[str] = (), score: str = "score", size: int = 0
) -> DataFrame:
    """Compute the exact ``auc`` of each group, with its ``positives`` and ``negatives`` counts.

    Rows with a null or NaN score or an unknown label are ignored, but their group still appears in
    the output. Pass the approximate row count as ``size``, if known, to keep partitions small.
    """
    input_exprs = {"score": quoted(score), "label": "label"}
    masked_df = select_columns(
        rows,
        group_cols,
        {
            k: f"IF({_valid_score_condition(score)}, {v}, NULL)"
            for k, v in input_exprs.items()
        },
    )
    keys = [*group_cols, "score"]
    return auc_from_counts(
        count_classes(repartition_by_size(masked_df, keys, size), keys), group_cols
    )


def auc_from_counts(
    counts: DataFrame, group_cols: Sequence[str], few_scores: bool = False
) -> DataFrame:
    """Compute ``roc_auc`` from class counts with one row per group and distinct ``score``.

    Pairs are counted within score ranges and then across ranges, so no task sorts a whole group.
    Set ``few_scores`` if the groups are known to be small, such as the bins of a feature.
    """
    edges = []
    if not few_scores:
        counts = materialize(counts)
        edges = compute_range_boundaries(counts, group_cols, "score")
    parts = counts.selectExpr("*", "positives / 2 * negatives AS wins")
    if not edges:
        return auc_from_parts(parts, group_cols, "score")
    bucketed_df = parts.selectExpr("*", f"{bucketize('score', edges)} AS _range")
    bucketed_df = repartition_by_size(
        bucketed_df, [*group_cols, "_range"], len(edges) * running.ROWS_PER_RANGE
    )
    return auc_from_parts(
        _merge_parts(bucketed_df, [*group_cols, "_range"], "score"),
        group_cols,
        "_range",
    )


def auc_from_parts(
    parts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Compute ``roc_auc`` from partial aggregates over disjoint, ascending score ranges.

    Each part holds its class counts and ``wins``: the number of positive-negative pairs within the
    part where the positive scores higher, with ties counted as half.
    """
    auc_expr = "try_divide(wins, double(positives) * negatives)"
    return select_columns(
        _merge_parts(parts, group_cols, order_col),
        [*group_cols, *CLASS_SUMS],
        {"auc": auc_expr},
    )


def _merge_parts(
    parts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    # Pair counts overflow 64-bit integers at a few billion rows, so use doubles.
    negatives_below_expr = f"double(sum(negatives) {over_clause(group_cols, quoted(order_col))} - negatives) AS _below"
    wins_agg = {"wins": "sum(wins + positives * _below)"}
    return aggregate(
        parts.selectExpr("*", negatives_below_expr), group_cols, CLASS_SUMS | wins_agg
    )


def approximate_auc(
    rows: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.003 in one pass, from a fixed set of class quantiles.

    The quantiles misplace at most 0.15% of a class at any threshold, regardless of ties or skew in
    the scores, and the errors of the two classes are at worst additive. Class counts are exact.
    """
    probabilities = array_literal(
        [(i + 0.5) / SUMMARY_QUANTILES for i in range(SUMMARY_QUANTILES)]
    )
    quantiles_expr = (
        f"percentile_approx({quoted(score)}, {probabilities}, {_SUMMARY_ACCURACY})"
    )
    valid_df = limit_sketch_partitions(rows.filter(_valid_score_condition(score)))
    summary_df = aggregate(
        valid_df,
        [*group_cols, "label"],
        {"size": "count(*)", "quantiles": quantiles_expr},
    )
    quantiles_df = summary_df.selectExpr(
        *map(quoted, group_cols), "label", "size", "explode(quantiles) AS score"
    )
    # Weight each quantile by its full class size so that the counts remain integers.
    weight_aggs = {
        "positives": "sum(size * label)",
        "negatives": "sum(size * (1 - label))",
    }
    auc_df = auc_from_counts(
        aggregate(quantiles_df, [*group_cols, "score"], weight_aggs),
        group_cols,
        few_scores=True,
    )
    class_count_exprs = {name: f"{name} DIV {SUMMARY_QUANTILES}" for name in CLASS_SUMS}
    return select_columns(auc_df, auc_df.columns, class_count_exprs)
