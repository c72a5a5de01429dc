"""Scorecard: supervised binning and weight of evidence (WoE) for string and numeric features.

String values are label-encoded in code point order and binned by their index. Because the encoding
preserves order, every cut point maps back to a string, so applying a scorecard compares each value
with a few literals and needs no join, regardless of the feature's cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import (
    aggregate,
    array_literal,
    with_columns,
    literal,
    format_literals,
    select_columns,
    quoted,
)
from riskloom.functions.values import bucketize
from riskloom.operators.binning import Bins, build_bin_table, fit_bins_from_counts
from riskloom.operators.encoding import (
    WOE_STATISTICS,
    build_label_index,
    add_woe_statistics,
)
from riskloom.operators.lookup import lookup_values
from riskloom.operators.relational import melt
from riskloom.operators.roc import CLASS_SUMS, auc_from_counts
from riskloom.session import create_small_df
from riskloom.sources.store import Table

_SAVED_SCHEMA = (
    "place INT, feature STRING, is_text BOOLEAN, bin INT, upper_cut DOUBLE, upper_text STRING, "
    "positives BIGINT, negatives BIGINT"
)


@dataclass(frozen=True)
class Scorecard:
    """Fitted ``bins``, plus the cut points and label index (``numbering``) of string features."""

    bins: Mapping[str, Bins]
    text_cuts: Mapping[str, Sequence[str]]
    numbering: DataFrame

    def table(self) -> DataFrame:
        """Return one row per feature and bin, with its bounds and class counts."""
        return build_bin_table(self.numbering.sparkSession, self.bins)

    def strength(self) -> DataFrame:
        """Return each feature's number of ``bins``, in-sample ``auc`` and ``total_iv``.

        The AUC scores every row with the unsmoothed positive rate of its bin.
        """
        bins_df = self.table()
        scored_df = bins_df.selectExpr(
            "*", "try_divide(positives, positives + negatives) AS score"
        )
        counts_df = aggregate(scored_df, ["feature", "score"], CLASS_SUMS)
        auc_df = auc_from_counts(counts_df, ["feature"], few_scores=True)
        agg_exprs = {"bins": "int(count(*))", "total_iv": "sum(iv)"}
        totals_df = aggregate(
            add_woe_statistics(bins_df, few_values=True), ["feature"], agg_exprs
        )
        return select_columns(
            totals_df.join(auc_df, "feature"), ("feature", "bins", "auc", "total_iv")
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its bin index.

        Unseen strings are binned by sort order, and nulls stay null.
        """
        bin_exprs = {}
        for name, bins in self.bins.items():
            bucket_expr = bucketize(name, self.text_cuts.get(name, bins.cuts))
            bin_exprs[name] = f"nvl2({quoted(name)}, {bucket_expr}, NULL)"
        return with_columns(df, bin_exprs)

    def assign_seen(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but strings not seen during fitting get a null bin."""
        index_cols = {name: f"_number_{i}" for i, name in enumerate(self.text_cuts)}
        binned_df = self.assign(lookup_values(df, self.numbering, "number", index_cols))
        seen_exprs = {
            name: f"nvl2({index_col}, {quoted(name)}, NULL)"
            for name, index_col in index_cols.items()
        }
        return select_columns(binned_df, df.columns, seen_exprs)

    def describe(
        self, binned_df: DataFrame, statistics: Sequence[str] = WOE_STATISTICS
    ) -> DataFrame:
        """Replace each bin index with the bin's statistics, in ``FEATURE_STATISTIC`` columns."""
        stat_exprs = {}
        for name, bins in self.bins.items():
            woe_stats = _compute_bin_woe(bins)
            for statistic in statistics:
                stat_exprs[f"{name}_{statistic}"] = (
                    f"{array_literal(woe_stats[statistic])}[{quoted(name)}]"
                    if woe_stats
                    else "double(NULL)"
                )
        passthrough_cols = [name for name in binned_df.columns if name not in self.bins]
        return select_columns(binned_df, passthrough_cols, stat_exprs)

    def encode(
        self, df: DataFrame, statistics: Sequence[str] = WOE_STATISTICS
    ) -> DataFrame:
        """Replace each feature with the WoE statistics of its bin."""
        return self.describe(self.assign(df), statistics)

    def rank_by_risk(self, df: DataFrame) -> DataFrame:
        """Replace each feature with the risk rank of its bin, where 0 is the lowest risk.

        A bin's risk is its share of all positives minus its share of all negatives.
        """
        rank_exprs = {
            name: f"array({format_literals(_compute_risk_ranks(bins))})[{quoted(name)}]"
            for name, bins in self.bins.items()
        }
        return with_columns(self.assign(df), rank_exprs)

    def save(self, path: str) -> None:
        """Write the label index, cut points and bin statistics as tables under ``path``."""
        spark = self.numbering.sparkSession
        records = []
        for position, (name, bins) in enumerate(self.bins.items()):
            text_cuts = self.text_cuts.get(name, [None] * len(bins.cuts))
            bin_rows = zip(
                (*bins.cuts, None), (*text_cuts, None), bins.positives, bins.negatives
            )
            is_text = name in self.text_cuts
            records += [
                (position, name, is_text, bin_index, *values)
                for bin_index, values in enumerate(bin_rows)
            ]
        Table(spark, f"{path}/numbering").replace(self.numbering)
        bins = add_woe_statistics(
            create_small_df(spark, records, _SAVED_SCHEMA), few_values=True
        )
        Table(spark, f"{path}/bins").replace(bins)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a scorecard written by ``save``."""
        bins, text_cuts = {}, {}
        bin_rows = sorted(
            Table(spark, f"{path}/bins").read().collect(), key=lambda row: row[:4]
        )
        for (_, name, is_text), group in groupby(bin_rows, key=lambda row: row[:3]):
            upper_cuts, upper_texts, positives, negatives = zip(
                *(row[4:8] for row in group)
            )
            bins[name] = Bins(upper_cuts[:-1], positives, negatives)
            if is_text:
                text_cuts[name] = upper_texts[:-1]
        return cls(bins, text_cuts, Table(spark, f"{path}/numbering").read())


def fit_scorecard(
    df: DataFrame, caps: Mapping[str, int], min_rows: int | Fraction
) -> Scorecard:
    """Fit bins for the columns in ``caps``. Nulls are ignored; fill them to make them a category.

    The label index is built from all rows; bins are fitted on rows whose ``label`` is 0 or 1.
    """
    return fit_scorecards(df, caps, min_rows, ["true"])[0]


def fit_scorecards(
    df: DataFrame,
    caps: Mapping[str, int],
    min_rows: int | Fraction,
    predicates: Sequence[str],
) -> list[Scorecard]:
    """Fit one scorecard per SQL predicate in a single scan, using only matching rows' labels."""
    dtypes = dict(df.dtypes)
    text_cols = [name for name in caps if dtypes[name] == "string"]
    label_exprs = {
        f"_label_{i}": f"IF({predicate}, label, NULL)"
        for i, predicate in enumerate(predicates)
    }
    cast_exprs = {
        name: f"string({quoted(name)}{'' if name in text_cols else ' + 0'})"
        for name in caps
    }
    long_df = melt(
        select_columns(df, (), label_exprs | cast_exprs),
        list(label_exprs),
        list(caps),
        "feature",
        "text",
    )
    long_df = long_df.filter("text IS NOT NULL")
    count_exprs = (
        f"struct(count_if({label_col} = 1) AS positives, count_if({label_col} = 0) AS negatives)"
        for label_col in label_exprs
    )
    counts_df = aggregate(
        long_df, ["feature", "text"], {"tallies": f"array({', '.join(count_exprs)})"}
    )
    indexed_df = build_label_index(counts_df)

    is_text = f"feature IN ({format_literals(text_cols)})" if text_cols else "false"
    subset_counts_df = indexed_df.selectExpr(
        "*", "posexplode(tallies) AS (subset, tally)"
    ).selectExpr(
        "concat(subset, ':', feature) AS feature",
        f"IF({is_text}, double(number), double(text)) AS value",
        "tally.*",
    )
    subset_caps = {
        f"{i}:{name}": caps[name] for i in range(len(predicates)) for name in caps
    }
    fitted_bins = fit_bins_from_counts(
        subset_counts_df.filter("positives + negatives > 0"), subset_caps, min_rows
    )
    bins_by_subset = [
        {name: fitted_bins.get(f"{i}:{name}", Bins()) for name in caps}
        for i in range(len(predicates))
    ]

    label_index_df = select_columns(
        indexed_df.filter(is_text), ("feature", "text", "number")
    )
    cut_indices = {
        name: {int(cut) for bins in bins_by_subset for cut in bins[name].cuts}
        for name in text_cols
    }
    text_by_index = _lookup_texts(label_index_df, cut_indices)
    return [
        Scorecard(
            bins,
            {
                name: tuple(text_by_index[name, int(cut)] for cut in bins[name].cuts)
                for name in text_cols
            },
            label_index_df,
        )
        for bins in bins_by_subset
    ]


def _lookup_texts(
    label_index_df: DataFrame, indices_by_feature: Mapping[str, set[int]]
) -> dict[tuple[str, int], str]:
    predicate = " OR ".join(
        f"feature = {literal(name)} AND number IN ({format_literals(sorted(indices))})"
        for name, indices in indices_by_feature.items()
        if indices
    )
    matched_rows = label_index_df.filter(predicate).collect() if predicate else []
    return {(row.feature, row.number): row.text for row in matched_rows}


def _compute_bin_woe(bins: Bins) -> dict[str, list[float]] | None:
    """Compute the ``add_woe_statistics`` values on the driver; None if no rows were labelled."""
    if not any(bins.positives + bins.negatives):
        return None
    positives = np.add(bins.positives, 1)
    negatives = np.add(bins.negatives, 1)
    positive_pct = 100 * positives / positives.sum()
    negative_pct = 100 * negatives / negatives.sum()
    efficiency = positive_pct - negative_pct
    woe = np.log(positive_pct / negative_pct)
    values = (efficiency, positives / (positives + negatives), woe, woe * efficiency)
    return {name: value.tolist() for name, value in zip(WOE_STATISTICS, values)}


def _compute_risk_ranks(bins: Bins) -> list[int]:
    """Rank bins by risk, breaking ties by bin index.

    Class shares are cross-multiplied so that the comparison is exact.
    """
    total_positives = sum(bins.positives)
    total_negatives = sum(bins.negatives)
    risks = [
        p * total_negatives - n * total_positives
        for p, n in zip(bins.positives, bins.negatives)
    ]
    order = sorted(range(len(risks)), key=risks.__getitem__)
    return [order.index(bin_index) for bin_index in range(len(risks))]
