"""Brute-force reference implementations used to verify the distributed fitted operators."""

import math
import re
import statistics
from bisect import bisect_left
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise

import numpy as np

from riskloom.enterprise import (
    MAX_BINS_BY_COLUMN,
    TIME_COLUMNS,
    CODE_COLUMNS,
    TEXT_COLUMNS,
)
from tests.support import read_table_rows


def is_present(value) -> bool:
    return value is not None and math.isfinite(value)


def auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing every positive with every negative."""
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def fit_reference_bins(
    pairs, max_bins: int, min_rows: int
) -> tuple[list[float], list[int], list[int]]:
    """Bin ``(value, label)`` pairs, evaluating every split with exact rational arithmetic.

    Return the cut points and the positive and negative counts per bin.
    """
    counts = Counter(pairs)
    values = sorted({value for value, _ in counts})
    cum_positives = [0, *accumulate(counts[value, 1] for value in values)]
    cum_negatives = [0, *accumulate(counts[value, 0] for value in values)]

    def class_counts(start, stop):
        return (
            cum_positives[stop] - cum_positives[start],
            cum_negatives[stop] - cum_negatives[start],
        )

    def impurity(start, stop):
        return Fraction(
            math.prod(class_counts(start, stop)), sum(class_counts(start, stop))
        )

    @cache
    def find_best_split(start, stop):
        valid_splits = [
            (impurity(start, i) + impurity(i, stop) - impurity(start, stop), i)
            for i in range(start + 1, stop)
            if min(sum(class_counts(start, i)), sum(class_counts(i, stop))) >= min_rows
        ]
        return (
            min(valid_splits)
            if valid_splits and all(class_counts(start, stop))
            else None
        )

    boundaries = [0, len(values)]
    while len(boundaries) <= max_bins:
        candidates = [
            split for span in pairwise(boundaries) if (split := find_best_split(*span))
        ]
        if not candidates:
            break
        boundaries = sorted([*boundaries, min(candidates)[1]])
    cuts = [(values[i - 1] + values[i]) / 2 for i in boundaries[1:-1]]
    return cuts, *map(
        list, zip(*(class_counts(*span) for span in pairwise(boundaries)))
    )


def build_bin_rows(feature: str, cuts, positives, negatives) -> list[dict]:
    columns = ("feature", "bin", "lower_cut", "upper_cut", "positives", "negatives")
    bins = enumerate(zip([None, *cuts], [*cuts, None], positives, negatives))
    return [
        dict(zip(columns, (feature, bin_index, *values))) for bin_index, values in bins
    ]


def binned_auc(positives, negatives) -> float | None:
    positive_rates = [p / (p + n) for p, n in zip(positives, negatives)]
    scores = [
        *np.repeat(positive_rates, positives),
        *np.repeat(positive_rates, negatives),
    ]
    return auc(scores, [1] * sum(positives) + [0] * sum(negatives))


def evidence(positives, negatives) -> list[dict]:
    bin_stats = []
    for p, n in zip(positives, negatives):
        positive_pct = 100 * (p + 1) / (sum(positives) + len(positives))
        negative_pct = 100 * (n + 1) / (sum(negatives) + len(negatives))
        pct_diff = positive_pct - negative_pct
        woe = math.log(positive_pct / negative_pct)
        rate = (p + 1) / (p + n + 2)
        bin_stats.append(
            {"efficiency": pct_diff, "rate": rate, "woe": woe, "iv": woe * pct_diff}
        )
    return bin_stats


def load_enterprises(data_dir: str) -> list[dict]:
    labels = {
        row["id"]: row["label"] for row in read_table_rows(data_dir, "train_labels")
    }
    train = read_table_rows(data_dir, "enterprise_train")
    test = read_table_rows(data_dir, "enterprise_test")
    return [
        *(row | {"is_train": True, "label": labels.get(row["id"])} for row in train),
        *(row | {"is_train": False, "label": None} for row in test),
    ]


def _raw_value(row: dict, feature: str) -> str | int:
    text = row[feature]
    if feature in TIME_COLUMNS:
        time_match = re.fullmatch(
            r" *([+-]?[0-9]+) *: *([+-]?[0-9]+) *", (text or "")[:5]
        )
        return int(time_match[1]) * 60 + int(time_match[2]) if time_match else -1
    if text is None:
        return "nan"
    return text if feature in CODE_COLUMNS else str(text.count(","))


class ReferenceScorecard:
    """Ordinal-encode strings over ``rows`` and fit bins on the labelled rows of ``train_rows``."""

    def __init__(self, rows: list[dict], train_rows: list[dict]):
        self.numbers = {
            name: {
                text: i
                for i, text in enumerate(sorted({_raw_value(r, name) for r in rows}))
            }
            for name in (*CODE_COLUMNS, "scope")
        }
        labelled = [row for row in train_rows if row["label"] in (0, 1)]
        self.bins = {
            name: fit_reference_bins(
                [(self.number(row, name), row["label"]) for row in labelled],
                max_bins,
                9,
            )
            for name, max_bins in MAX_BINS_BY_COLUMN.items()
        }
        self.evidence = {name: evidence(*bins[1:]) for name, bins in self.bins.items()}

    def number(self, row: dict, feature: str) -> int | None:
        value = _raw_value(row, feature)
        return value if feature in TIME_COLUMNS else self.numbers[feature].get(value)

    def bin(self, row: dict, feature: str) -> int | None:
        encoded = self.number(row, feature)
        return None if encoded is None else bisect_left(self.bins[feature][0], encoded)

    def encode(self, row: dict, metrics=("woe",)) -> dict:
        bins = {feature: self.bin(row, feature) for feature in TEXT_COLUMNS}
        return {
            f"{feature}_{metric}": (
                None if bin_index is None else self.evidence[feature][bin_index][metric]
            )
            for feature, bin_index in bins.items()
            for metric in metrics
        }


def impute(rows: list[dict], target: str, predictors: list[str], k: int) -> list[dict]:
    """Impute the target with an exhaustive k-NN search over donors. Missing values must be None."""
    recipients = [row for row in rows if row[target] is None]
    donors = [
        row
        for row in rows
        if all(row[name] is not None for name in (target, *predictors))
    ]

    def non_null_values(name, records):
        return [row[name] for row in records if row[name] is not None]

    usable_predictors = [
        name for name in predictors if non_null_values(name, recipients)
    ]
    medians = {
        name: statistics.median(non_null_values(name, recipients))
        for name in usable_predictors
    }
    scales = {
        name: statistics.pstdev(non_null_values(name, rows)) or 1
        for name in usable_predictors
    }
    donor_columns = {
        name: np.array(non_null_values(name, donors))
        for name in ("id", target, *usable_predictors)
    }
    imputed = {}
    for row in recipients if donors else []:
        point = medians | {
            name: row[name] for name in usable_predictors if row[name] is not None
        }
        squared_diffs = (
            ((point[name] - donor_columns[name]) / scales[name]) ** 2
            for name in usable_predictors
        )
        nearest = np.lexsort(
            (donor_columns["id"], sum(squared_diffs, np.zeros(len(donors))))
        )[:k]
        imputed[row["id"]] = float(
            donor_columns[target][nearest].cumsum()[-1] / len(nearest)
        )
    return [row | {target: imputed.get(row["id"], row[target])} for row in rows]
