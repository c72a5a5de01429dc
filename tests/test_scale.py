"""Tests for query plan and partitioning properties that affect scalability on a cluster."""

import contextlib
import io
from collections import Counter

import pytest

from riskloom import features
from riskloom.operators import imputation, lookup, neighbours, roc, running
from riskloom.plans import evaluation
from riskloom.session import materialize
from riskloom.sources.inputs import read_input, read_training
from tests.support import assert_rows_equal


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_fraction(df) -> float:
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def test_inference_features_need_no_shuffle_join_or_python_udf(spark, small_dir):
    def prepare_inputs(df):
        return features.prepare_scorecard_inputs(features.derive_features(df))

    scorecard = features.fit_enterprise_scorecard(
        prepare_inputs(read_training(spark, small_dir))
    )
    test_df = prepare_inputs(read_input(spark, small_dir, "enterprise_test"))
    plan = get_query_plan(features.build_model_features(test_df, scorecard))
    assert not any(node in plan for node in ("Exchange", "Join", "Python", "Arrow"))


@pytest.mark.parametrize("donors_per_cell", [50, 1000], ids=["many cells", "one cell"])
def test_nearest_neighbours_uses_only_equi_joins(spark, monkeypatch, donors_per_cell):
    monkeypatch.setattr(neighbours, "DONORS_PER_CELL", donors_per_cell)
    points_df = spark.range(400).selectExpr("id", "sqrt(id) AS x")
    plan = get_query_plan(
        neighbours.nearest_neighbours(points_df, points_df, {"x": 1.0}, k=3)
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_recipient_medians_do_not_scan_complete_rows(spark, monkeypatch):
    original_exact_medians = imputation.exact_medians
    plans = []

    def exact_medians_spy(df, columns):
        plans.append(get_query_plan(df))
        return original_exact_medians(df, columns)

    monkeypatch.setattr(imputation, "exact_medians", exact_medians_spy)
    input_df = spark.range(9).selectExpr(
        "id", "double(id) AS x", "double(nullif(id, 4)) AS y"
    )
    imputed_df = imputation.impute(input_df, ["y"], ["x", "y"], k=2)
    assert imputed_df.filter("id = 4").first().y == 4 and "Union" not in plans[0]


def test_lookup_join_broadcasts_only_below_size_threshold(spark, monkeypatch, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(60_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS found")
    broadcast_join_df = lookup.lookup_join(df, lookup_df, ["key"])
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1 << 20)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 500)
    salted_join_df = lookup.lookup_join(df, lookup_df, ["key"])
    assert "Broadcast" in get_query_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_query_plan(salted_join_df)
    assert largest_partition_fraction(salted_join_df) < 0.2
    assert sorted(salted_join_df.collect()) == sorted(broadcast_join_df.collect())


def test_skew_join_salts_hot_keys_on_either_side(spark, monkeypatch, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 500)
    left_df = spark.range(0, 60_000, 1, 32).selectExpr("IF(id % 3 = 0, 1, id) AS key")
    right_df = spark.range(0, 50_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 2, id) AS key", "7 AS found"
    )
    joined_df = lookup.skew_join(left_df, right_df, ["key"])
    assert largest_partition_fraction(joined_df) < 0.25
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", "left").collect()
    )


def test_blend_auc_partition_count_scales_with_input_size(
    spark, small_dir, monkeypatch
):
    expected = evaluation.blend_auc_gain(spark, small_dir).toArrow()
    partition_counts = []

    def materialize_spy(counts_df):
        materialized_df = materialize(counts_df)
        partition_counts.append(materialized_df.rdd.getNumPartitions())
        return materialized_df

    monkeypatch.setattr(running, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(roc, "materialize", materialize_spy)
    assert_rows_equal(evaluation.blend_auc_gain(spark, small_dir), expected)
    assert (
        partition_counts[0]
        >= 3 * read_input(spark, small_dir, "fold_scores").count() / 300
    )


def test_range_buckets_stay_small_for_tightly_clustered_values(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 2000)
    values_df = materialize(
        spark.range(60_000).selectExpr("IF(id < 10, id, 0.5 + id * 1e-13) AS x")
    )
    bucket_expr = running.bucketize(
        "x", running.compute_range_boundaries(values_df, [], "x")
    )
    bucket_sizes = (
        values_df.selectExpr(f"{bucket_expr} AS range")
        .groupBy("range")
        .count()
        .collect()
    )
    assert max(size for _, size in bucket_sizes) < 2 * 2000
