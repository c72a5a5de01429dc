"""Relational helpers to union, split, join, deduplicate and patch DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    aggregate,
    with_columns,
    format_identifiers,
    select_columns,
    quoted,
)
from riskloom.functions.values import finite_or_null, fill_null
from riskloom.operators.lookup import lookup_join

MAX_SKETCH_TASKS = 4096


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns, including those with special characters in their names."""
    drop_cols = set(drop)
    selected_cols = [
        name for name in (df.columns if keep is None else keep) if name not in drop_cols
    ]
    return select_columns(df, selected_cols).withColumnsRenamed(dict(rename or {}))


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null, so that missing values are always null."""
    return with_columns(df, {name: finite_or_null(name) for name in columns})


def fill_constant(
    df: DataFrame, columns: Iterable[str], sentinel: int = -1
) -> DataFrame:
    """Replace nulls with a sentinel value, converted to a string for string columns."""
    dtypes = dict(df.dtypes)
    fill_values = {
        name: str(sentinel) if dtypes[name] == "string" else sentinel
        for name in columns
    }
    return with_columns(
        df, {name: fill_null(name, value) for name, value in fill_values.items()}
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``columns`` to long format, so that a single aggregation covers all of them."""
    return df.unpivot(
        list(map(quoted, id_cols)), list(map(quoted, columns)), var_name, value_name
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task has to merge every partition's sketch."""
    return df.coalesce(MAX_SKETCH_TASKS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets by column name, adding an ``is_train`` flag."""
    return union_all(
        [
            train_df.selectExpr("*", "true AS is_train"),
            test_df.selectExpr("*", "false AS is_train"),
        ]
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined DataFrame into train and test sets using its ``is_train`` flag."""
    return df.filter("is_train").drop("is_train"), df.filter("NOT is_train").drop(
        "is_train"
    )


def split_by_null(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows where ``column`` is not null and the rows where it is null."""
    return df.filter(f"{quoted(column)} IS NOT NULL"), df.filter(
        f"{quoted(column)} IS NULL"
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that have a null in any of ``columns``."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def join_labels(df: DataFrame, labels_df: DataFrame, key: str = "id") -> DataFrame:
    """Left join ``label`` onto the rows. Unlabelled rows get null; unmatched labels are dropped."""
    return df.join(select_columns(labels_df, (key, "label")), key, "left")


def join_records_to_labels(
    labels_df: DataFrame, df: DataFrame, key: str = "id"
) -> DataFrame:
    """Left join records onto labels. Unmatched labels get nulls; unlabelled records are dropped."""
    return labels_df.join(df, key, "left")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows whose ``label`` is 0 or 1; any other value is treated as unknown."""
    return df.filter("label IN (0, 1)")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, negate: bool = False
) -> DataFrame:
    """Keep rows whose key is in ``keys_df`` (semi join) or, with ``negate``, is not (anti join)."""
    return df.join(
        select_columns(keys_df, [key]).distinct(),
        key,
        "left_anti" if negate else "left_semi",
    )


def get_latest_records(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest record for each key by ``order_cols``, with nulls ranked lowest.

    Uses an aggregation, so a skewed key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    latest_expr = f"max_by(struct({format_identifiers(value_cols)}), struct({format_identifiers(order_cols)}))"
    latest_df = aggregate(df, [key], {"_newest": latest_expr})
    return select_columns(
        latest_df, df.columns, {name: f"_newest.{quoted(name)}" for name in value_cols}
    )


def get_latest_non_null_values(
    df: DataFrame, key: str, columns: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest non-null value of each column for each key."""
    order_expr = f"struct({format_identifiers(order_cols)})"
    latest_aggs = {
        name: f"max_by({quoted(name)}, {order_expr}) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        for name in columns
    }
    return aggregate(df, [key], latest_aggs)


def fill_nulls_from_patch(
    df: DataFrame, patch_df: DataFrame, key: str, columns: Sequence[str], count_col: str
) -> DataFrame:
    """Fill nulls in ``columns`` from ``patch_df``, which must have one row per key.

    The number of values filled in each row is stored in ``count_col``.
    """
    patch_aliases = {f"_patch_{i}": quoted(name) for i, name in enumerate(columns)}
    joined_df = lookup_join(df, select_columns(patch_df, [key], patch_aliases), [key])
    fill_exprs = {
        name: f"coalesce({old}, {new})"
        for name, (new, old) in zip(columns, patch_aliases.items())
    }
    fill_count_expr = " + ".join(
        f"int({old} IS NULL AND {new} IS NOT NULL)"
        for new, old in patch_aliases.items()
    )
    return select_columns(
        joined_df, df.columns, fill_exprs | {count_col: fill_count_expr}
    )


def get_table_shape(df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return one row with the ``row_count``, ``column_count`` and any additional aggregates."""
    shape_aggs = {"row_count": "count(*)", "column_count": str(len(df.columns))}
    return aggregate(df, (), shape_aggs | extra_aggs)


def preview(df: DataFrame, order_cols: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``order_cols``, without a full sort."""
    return df.orderBy(*map(quoted, order_cols)).limit(num_rows)
