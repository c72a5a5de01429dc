"""Readers for the jobs' input tables, with schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.enterprise import AMOUNT_COLUMNS, TEXT_COLUMNS
from riskloom.functions.sql import with_columns, select_columns, quoted
from riskloom.operators.relational import join_labels, filter_labelled, union_train_test
from riskloom.sources import files
from riskloom.sources.csv_files import read_source_csv

RECORD_TYPES = dict.fromkeys(TEXT_COLUMNS, "string") | dict.fromkeys(
    AMOUNT_COLUMNS, "double"
)
_ENTERPRISE_TYPES = {"id": "bigint"} | RECORD_TYPES
_SCORE_TYPES = {"id": "bigint", "label": "double"}

INPUT_TYPES = {
    "enterprise_train": _ENTERPRISE_TYPES,
    "enterprise_test": _ENTERPRISE_TYPES,
    "train_labels": {"id": "bigint", "label": "int"},
    "enterprise_filings": {
        "filing_id": "bigint",
        "id": "bigint",
        "filed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **RECORD_TYPES,
    },
    "csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
    "scores_a": _SCORE_TYPES,
    "scores_b": _SCORE_TYPES,
    "scores_c": _SCORE_TYPES,
    "member_scores": {"id": "bigint", "model": "int", "score": "double"},
    "fold_scores": {"id": "bigint", "cell": "int", "fold": "int", "score": "double"},
    "tree_nodes": {
        "model": "int",
        "tree": "int",
        "node": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "missing_left": "boolean",
        "left_node": "int",
        "right_node": "int",
        "leaf_value": "double",
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def get_input_schema(table: str) -> str:
    """Return an input table's DDL schema, for readers that cannot infer one."""
    return ", ".join(f"{name} {dtype}" for name, dtype in INPUT_TYPES[table].items())


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table: str
) -> None:
    """Raise a ``SchemaError`` listing every column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} ({dtype}) is absent"
        )
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``TABLE.parquet``, falling back to ``TABLE.csv``, in the declared column order.

    Record tables keep any extra columns, such as additional balances, after the declared ones.
    """
    expected_types = INPUT_TYPES[table]
    paths = files.glob_paths(spark, f"{data_dir}/{table}.{{parquet,csv}}")
    if len(paths) == 1 and paths[0].endswith(".csv"):
        df = read_source_csv(spark, paths[0], expected_types)
    else:
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    if tz_aware_cols := [name for name, dtype in df.dtypes if dtype == "timestamp"]:
        df = with_columns(
            df,
            {name: f"CAST({quoted(name)} AS TIMESTAMP_NTZ)" for name in tz_aware_cols},
        )
    require_columns(df, expected_types, table)
    passthrough_cols = (
        df.columns if RECORD_TYPES.keys() <= expected_types.keys() else []
    )
    return (
        df
        if df.columns == list(expected_types)
        else select_columns(df, [*expected_types, *passthrough_cols])
    )


def get_input_version(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the record and label files that changes when any of them does."""
    pattern = (
        f"{data_dir}/{{enterprise_train,enterprise_test,train_labels}}.{{parquet,csv}}"
    )
    return files.fingerprint(spark, [pattern])


def read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all training records with their raw label, which is null for unlabelled records."""
    labels_df = read_input(spark, data_dir, "train_labels")
    return join_labels(read_input(spark, data_dir, "enterprise_train"), labels_df)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training records whose label is 0 or 1."""
    return filter_labelled(read_training(spark, data_dir))


def read_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of train and test records, flagged by ``is_train``."""
    train_df = read_input(spark, data_dir, "enterprise_train")
    return union_train_test(train_df, read_input(spark, data_dir, "enterprise_test"))


def read_enterprises_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of train and test records, with a ``label`` that is null for test rows."""
    combined_df = union_train_test(
        read_training(spark, data_dir), read_input(spark, data_dir, "enterprise_test")
    )
    return select_columns(
        combined_df, ("id", "is_train", "label", *combined_df.columns)
    )
