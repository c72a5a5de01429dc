"""Data quality checks and profiling to run on the inputs before training."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from riskloom.enterprise import AMOUNT_COLUMNS, MAX_BINS, RECORD_COLUMNS, TEXT_COLUMNS
from riskloom.features import cast_to_categorical, clean_amounts
from riskloom.functions.sql import aggregate, with_columns
from riskloom.operators.relational import limit_sketch_partitions, melt, union_all
from riskloom.session import create_small_df
from riskloom.sources.inputs import read_enterprises, read_input
from riskloom.sources.outputs import OutputPublisher

# Maps each check to its table and failure condition, evaluated on one row of flags per id. A flag
# is null if the id is missing from its source table.
_CHECKS = {
    "train_without_label": (
        "enterprise_train",
        "train_scope IS NOT NULL AND is_binary IS NULL",
    ),
    "train_null_scope": ("enterprise_train", "NOT train_scope"),
    "test_with_label": (
        "enterprise_test",
        "test_scope IS NOT NULL AND is_binary IS NOT NULL",
    ),
    "test_null_scope": ("enterprise_test", "NOT test_scope"),
    "label_without_row": (
        "train_labels",
        "is_binary IS NOT NULL AND train_scope IS NULL",
    ),
    "label_not_binary": ("train_labels", "NOT is_binary"),
}
_TABLE_FLAGS = {
    "enterprise_train": ("train_scope", "scope IS NOT NULL"),
    "enterprise_test": ("test_scope", "scope IS NOT NULL"),
    "train_labels": ("is_binary", "(label IN (0, 1)) IS TRUE"),
}

# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def validate_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate records and labels for consistency, and quarantine the ids that fail a check.

    Failures are counted, not raised. All six checks share a single shuffle of ids and flags.
    """
    tables = {name: read_input(spark, data_dir, name) for name in _TABLE_FLAGS}
    flags_df = union_all(
        tables[name].selectExpr("id", f"{condition} AS {flag}")
        for name, (flag, condition) in _TABLE_FLAGS.items()
    )
    flags_by_id_df = aggregate(
        flags_df, ["id"], {flag: f"max({flag})" for flag, _ in _TABLE_FLAGS.values()}
    )
    check_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, (_, condition) in _CHECKS.items()
    )
    failures_df = flags_by_id_df.selectExpr(
        "id", f"explode(array_compact(array({check_exprs}))) AS check_name"
    )
    quarantine_df = OutputPublisher(spark, out_dir).publish(
        "input_quarantine", failures_df
    )
    row_count_dfs = [
        tables[table].selectExpr(f"'{name}' AS check_name", "count(*) AS checked")
        for name, (table, _) in _CHECKS.items()
    ]
    return aggregate(
        union_all([*row_count_dfs, quarantine_df]),
        ["check_name"],
        {"checked": "max(checked)", "failures": "count(id)"},
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and distinct values for every column of both enterprise tables."""
    table_name_expr = {
        "table_name": "IF(is_train, 'enterprise_train', 'enterprise_test')"
    }
    enterprises_df = with_columns(
        clean_amounts(read_enterprises(spark, data_dir)), table_name_expr
    )
    group_keys = ["table_name", "column_name"]
    value_count_dfs = [
        aggregate(
            melt(enterprises_df, ["table_name"], columns, "column_name", "value"),
            [*group_keys, "value"],
            {"cells": "count(*)"},
        ).selectExpr(*group_keys, "value IS NOT NULL AS is_present", "cells")
        for columns in (TEXT_COLUMNS, AMOUNT_COLUMNS)
    ]
    all_columns_df = create_small_df(
        spark,
        product(("enterprise_train", "enterprise_test"), RECORD_COLUMNS, [False], [0]),
        "table_name STRING, column_name STRING, is_present BOOLEAN, cells BIGINT",
    )
    agg_exprs = {
        "row_count": "sum(cells)",
        "missing": "sum(IF(is_present, 0, cells))",
        "distinct_values": "count_if(is_present)",
    }
    return aggregate(
        union_all([*value_count_dfs, all_columns_df]), group_keys, agg_exprs
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text feature's cardinality with HyperLogLog to choose its maximum bin count."""
    categorical_df = cast_to_categorical(
        read_enterprises(spark, data_dir), TEXT_COLUMNS
    )
    # Hash the values first, because the sketch ignores empty strings.
    sketch_exprs = {
        name: f"hll_sketch_estimate(hll_sketch_agg(xxhash64({name}), {_SKETCH_BITS}))"
        for name in TEXT_COLUMNS
    }
    estimates_df = aggregate(
        limit_sketch_partitions(categorical_df),
        (),
        {"row_count": "count(*)"} | sketch_exprs,
    )
    return melt(
        estimates_df, ["row_count"], TEXT_COLUMNS, "feature", "distinct_estimate"
    ).selectExpr(
        "feature",
        "row_count",
        "distinct_estimate",
        f"int(least(distinct_estimate, {MAX_BINS})) AS bin_cap",
    )
