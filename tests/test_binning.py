"""Tests for supervised binning, scorecards and screening against an exact brute-force reference."""

import math
from bisect import bisect_left
from collections import Counter
from functools import cache

import pandas as pd
import pytest

from riskloom.enterprise import AMOUNT_COLUMNS, SCREENING_COLUMNS, TEXT_COLUMNS
from riskloom.operators.binning import (
    approximate_tree_bins,
    fit_bins_from_counts,
    tree_bins,
)
from riskloom.operators.roc import roc_auc
from riskloom.operators.scorecard import Scorecard, fit_scorecard
from riskloom.plans import scorecards, screening
from riskloom.session import create_small_df
from riskloom.sources.store import Table
from tests import brute_force
from tests.brute_force import ReferenceScorecard, fit_reference_bins, is_present
from tests.support import copy_with_changes, to_records, read_table_rows

COUNTS_SCHEMA = "feature STRING, value DOUBLE, positives BIGINT, negatives BIGINT"


@cache
def plain(data_dir):
    rows = brute_force.load_enterprises(data_dir)
    return rows, ReferenceScorecard(rows, rows)


@cache
def plain_amounts(data_dir):
    labelled = [row for row in plain(data_dir)[0] if row["label"] in (0, 1)]
    pairs_by_column = {
        c: [(row[c], row["label"]) for row in labelled if is_present(row[c])]
        for c in AMOUNT_COLUMNS
    }
    return {
        name: (pairs, fit_reference_bins(pairs, 25, 9))
        for name, pairs in pairs_by_column.items()
        if pairs
    }


def reference_screening(data_dir):
    train_by_id = {
        row["id"]: row for row in read_table_rows(data_dir, "enterprise_train")
    }
    labels = [
        row
        for row in read_table_rows(data_dir, "train_labels")
        if row["label"] in (0, 1)
    ]
    fitted = {}
    for name in SCREENING_COLUMNS:
        values = [train_by_id.get(row["id"], {name: "nan"})[name] for row in labels]
        values = ["-1" if value is None else value for value in values]
        ordinal_codes = {value: code for code, value in enumerate(sorted(set(values)))}
        pairs = [
            (ordinal_codes[value], row["label"]) for value, row in zip(values, labels)
        ]
        cuts, positives, negatives = fit_reference_bins(
            pairs, 10, math.ceil(len(pairs) / 1000)
        )
        fitted[name] = (
            [bisect_left(cuts, code) for code, _ in pairs],
            positives,
            negatives,
        )
    return labels, fitted


@pytest.mark.parametrize(
    "cap, cuts", [(1, ()), (2, (2.5,)), (3, (2.5, 3.5)), (9, (1.5, 2.5, 3.5))]
)
def test_highest_gain_split_is_chosen_first(spark, cap, cuts):
    counts = [
        ("x", float(value), p, 10 - p) for value, p in enumerate((0, 2, 9, 5), start=1)
    ]
    assert (
        fit_bins_from_counts(
            create_small_df(spark, counts, COUNTS_SCHEMA), {"x": cap}, 9
        )["x"].cuts
        == cuts
    )


def test_scorecard_ignores_nulls_and_auc_matches_woe_encoding(spark):
    ages = [(age, int(i < p)) for age, p in enumerate((0, 2, 9, 5)) for i in range(10)]
    df = create_small_df(spark, [*ages, (None, 1)], "age INT, label INT")
    scorecard = fit_scorecard(df, caps={"age": 3}, min_rows=9)
    expected_auc = pytest.approx(0.864583, abs=1e-6)
    assert scorecard.strength().first().auc == expected_auc
    assert roc_auc(scorecard.encode(df), score="age_woe").collect() == [
        (16, 24, expected_auc)
    ]


def test_split_gains_are_compared_beyond_float_precision(spark):
    large_count = 10**17
    counts = [
        ("x", 1.0, large_count, 0),
        ("x", 2.0, 0, large_count),
        ("x", 3.0, large_count + 1, 0),
    ]
    assert fit_bins_from_counts(
        create_small_df(spark, counts, COUNTS_SCHEMA), {"x": 2}, 1
    )["x"].cuts == (2.5,)


def test_cut_point_separates_adjacent_floats(spark):
    lower = math.nextafter(1.0, 2.0)
    df = create_small_df(
        spark, [(lower, 0), (math.nextafter(lower, 2.0), 1)], "x DOUBLE, label INT"
    )
    assert tree_bins(df, {"x": 2}, 1)["x"].cuts == (lower,)


def test_scorecard_save_load_round_trip_with_special_characters(spark, tmp_path):
    rows = [("it's", 1.5, 0), ("${x}", 1.5, 1), ("\\", 7.0, 1), ("𠮟", -2.0, 0)] * 3
    df = create_small_df(spark, rows, "`行业.代码` STRING, `a/b` DOUBLE, label INT")
    scorecard = fit_scorecard(df, {"行业.代码": 4, "a/b": 4}, 1)
    scorecard.save(str(tmp_path))
    loaded = Scorecard.load(spark, str(tmp_path))
    assert (loaded.bins, loaded.text_cuts) == (scorecard.bins, {"行业.代码": ("\\",)})
    assert set(loaded.assign_seen(df).collect()) == {
        (1, 1, 0),
        (0, 1, 1),
        (0, 2, 1),
        (1, 0, 0),
    }


def test_approximate_bins_have_exact_counts_and_near_exact_impurity(spark, data_root):
    def gini_impurity(bins):
        return (
            bins.positives * bins.negatives / (bins.positives + bins.negatives)
        ).sum()

    data_dir = str(data_root / "sf0.1")
    rows = brute_force.load_enterprises(data_dir)
    exact = scorecards.tree_bins_amounts(spark, data_dir).toPandas()
    approx = scorecards.approx_tree_bins(spark, data_dir).toPandas().sort_values("bin")
    for name in AMOUNT_COLUMNS:
        bins = approx[approx.feature == name]
        cuts = list(bins.upper_cut[:-1])
        counts = Counter(
            (bisect_left(cuts, r[name]), r["label"])
            for r in rows
            if is_present(r[name])
        )
        assert list(bins.positives) == [counts[bin_index, 1] for bin_index in bins.bin]
        assert list(bins.negatives) == [counts[bin_index, 0] for bin_index in bins.bin]
        assert len(bins) <= 25 and (bins.positives + bins.negatives).min() >= 9
        assert gini_impurity(bins) <= 1.02 * gini_impurity(exact[exact.feature == name])


@pytest.mark.parametrize(
    "noise", ["false", "id % 1700 = 0"], ids=["alone", "among others"]
)
def test_approximate_bins_isolate_narrow_range_of_positives(spark, noise):
    label_expr = f"int(id BETWEEN 150007 AND 150126 OR {noise}) AS label"
    df = spark.range(200_000).selectExpr(
        "sqrt(id) AS x", "double(NULL) AS empty", label_expr
    )
    fitted = [
        fit(df, {"x": 25, "empty": 25}, 9) for fit in (tree_bins, approximate_tree_bins)
    ]
    exact_impurity, approx_impurity = (
        sum(p * n / (p + n) for p, n in zip(bins["x"].positives, bins["x"].negatives))
        for bins in fitted
    )
    assert approx_impurity <= 1.02 * exact_impurity and list(fitted[1]) == ["x"]


def test_out_of_fold_woe_is_null_when_other_folds_have_no_labels(
    spark, small_dir, tmp_path
):
    transforms = {
        "train_labels": lambda rows: [row for row in rows if row["id"] % 5 == 2]
    }
    single_fold_dir = copy_with_changes(small_dir, tmp_path / "data", **transforms)
    rows = to_records(scorecards.woe_out_of_fold(spark, single_fold_dir))
    assert {row[f"{name}_woe"] for row in rows for name in TEXT_COLUMNS} == {None}
