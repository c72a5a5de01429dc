"""Broadcast and salted joins for tables of unknown size or with skewed join keys."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    aggregate,
    format_identifiers,
    literal,
    format_literals,
    select_columns,
    quoted,
)
from riskloom.session import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 50_000
HOT_KEY_SAMPLE = 0.01

_MAX_HOT_KEYS = 2000
_MAX_SALTS = 4096
_UNHASHABLE_TYPE_PATTERN = re.compile("map<|variant")


def lookup_join(rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, which must have one row per join key.

    The lookup table's size is estimated first. A small table is broadcast; a large one uses a
    sort-merge join in which hot keys are salted to spread their rows across tasks.
    """
    return lookup_join_materialized(rows, materialize(lookup_df), on)


def lookup_join_materialized(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform ``lookup_join`` with a lookup table that is already materialized."""
    return _broadcast_or_salted_join(
        rows, lookup_df, on, estimate_table_bytes(lookup_df)
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a table's in-memory size in a join, in bytes."""
    return df.selectExpr(_size_bytes_expr(df)).first()[0] or 0


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a materialized table for a broadcast join if small, or a sort-merge join otherwise."""
    return (
        F.broadcast(df)
        if estimate_table_bytes(df) <= BROADCAST_BYTES
        else df.hint("merge")
    )


def lookup_values(
    rows: DataFrame,
    dictionary_df: DataFrame,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Look up several columns in a materialized ``(feature, text, ...)`` dictionary table.

    ``output_cols`` maps each input column to a new column that receives the dictionary's
    ``value_col``, or null if there is no match. Each feature is sized and joined separately, so a
    high-cardinality feature does not prevent the others from being broadcast.
    """
    filtered_df = dictionary_df.filter(
        f"feature IN ({format_literals(output_cols) or 'NULL'})"
    )
    bytes_by_feature = dict(
        aggregate(
            filtered_df, ["feature"], {"size": _size_bytes_expr(filtered_df)}
        ).collect()
    )
    for name, output_col in output_cols.items():
        entries_df = dictionary_df.filter(f"feature = {literal(name)}")
        lookup_df = select_columns(
            entries_df, (), {name: "text", output_col: quoted(value_col)}
        )
        rows = _broadcast_or_salted_join(
            rows, lookup_df, [name], bytes_by_feature.get(name, 0)
        )
    return rows


def skew_join(rows: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a skew-tolerant, many-to-many left join on non-null keys.

    Keys that produce many output rows are salted on a two-dimensional grid: each side is salted
    along one axis and replicated along the other, so that every cell produces a small, even share
    of the result.
    """
    on, spark = list(on), rows.sparkSession
    grids_df = materialize(_compute_salt_grids(rows, right_df, on))
    (num_cells,) = grids_df.selectExpr("sum(_height * _width)").first()
    if not num_cells:
        return rows.join(right_df, on, "left")
    grids_df, salted_keys = with_join_hint(grids_df), [*on, "_y", "_x"]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        num_cells, max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
    )

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        num_salts_col: str,
        replica_col: str,
        num_replicas_col: str,
    ) -> DataFrame:
        salt_expr = f"int(pmod(xxhash64(monotonically_increasing_id()), {num_salts_col})) AS {salt_col}"
        # Row-ID salts spread out exact duplicates. Materialize them, as a retry could change them.
        salted_df = materialize(df.join(grids_df, on).selectExpr("*", salt_expr))
        return _replicate_for_salts(
            salted_df, num_replicas_col, replica_col
        ).repartition(num_partitions, *salted_keys)

    salted_right_df = salt_and_replicate(
        right_df.selectExpr("*", "true AS _is_match"), "_x", "_width", "_y", "_height"
    )
    skewed_df = salt_and_replicate(rows, "_y", "_height", "_x", "_width").join(
        salted_right_df.drop("_height", "_width").hint("merge"), salted_keys, "left"
    )
    unskewed_df = rows.join(grids_df, on, "left_anti").join(
        right_df.join(grids_df, on, "left_anti"), on, "left"
    )
    # A key with several salts in ``right_df`` always has a match, even if one cell is empty.
    return unskewed_df.union(
        select_columns(skewed_df.filter("_is_match OR _width = 1"), unskewed_df.columns)
    )


def _compute_salt_grids(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the salt grid's ``_height`` and ``_width`` for each key too large for one task."""
    keys_df = select_columns(rows, on, {"_is_row": "true"}).union(
        select_columns(right_df, on, {"_is_row": "false"})
    )
    count_exprs = {"_rows": "count_if(_is_row)", "_others": "count_if(NOT _is_row)"}
    counts_df = aggregate(
        keys_df,
        on,
        {name: f"greatest({expr}, 1D)" for name, expr in count_exprs.items()},
    )
    num_cells = f"least(ceil(_rows * _others / {ROWS_PER_SALT}), {_MAX_SALTS})"
    height = f"least({num_cells}, ceil(sqrt({num_cells} * _rows / _others)))"
    shape_exprs = {
        "_height": f"int({height})",
        "_width": f"int(ceil({num_cells} / {height}))",
    }
    return select_columns(counts_df.filter(f"{num_cells} > 1"), on, shape_exprs)


def _size_bytes_expr(df: DataFrame) -> str:
    """Return a SQL aggregate that estimates table size, including strings and numeric arrays."""
    size_exprs = [f"{32 + 8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(
                f"coalesce(array_size({quoted(name)}), 0) * {24 + 8 * dtype.count(',')}L"
            )
    return f"sum({' + '.join(size_exprs)})"


def _broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], size: int
) -> DataFrame:
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(on), "left")
    if salts := _salt_count_expr(rows, on):
        rows = _add_salt(rows, salts, "_salt")
        lookup_df = _replicate_for_salts(lookup_df, salts, "_salt")
        on = [*on, "_salt"]
    return rows.join(lookup_df.hint("merge"), list(on), "left").drop("_salt")


def _salt_count_expr(rows: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salts per key, or None if there are no hot keys.

    Hot keys are detected by sampling. A missed key is still joined correctly, but in a single task.
    """
    key_hash = f"xxhash64({format_identifiers(on)})"
    sample_df = rows.selectExpr(f"{key_hash} AS key").sample(HOT_KEY_SAMPLE, seed=0)
    agg_exprs = {"salts": f"ceil(count(*) / {HOT_KEY_SAMPLE * ROWS_PER_SALT})"}
    hot_keys_df = aggregate(sample_df, ["key"], agg_exprs).filter("salts > 1")
    salts_by_key = dict(
        hot_keys_df.orderBy("salts", ascending=False).take(_MAX_HOT_KEYS)
    )
    if not salts_by_key:
        return None
    return f"IF({key_hash} IN ({format_literals(salts_by_key)}), {min(_MAX_SALTS, max(salts_by_key.values()))}, 1)"


def _add_salt(rows: DataFrame, salts: str, salt_col: str) -> DataFrame:
    # The partition ID spreads out exact duplicates and, unlike a random salt, is stable on retry.
    hashable_cols = format_identifiers(
        column
        for column, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    )
    return rows.selectExpr(
        "*", f"pmod(hash({hashable_cols}, spark_partition_id()), {salts}) AS {salt_col}"
    )


def _replicate_for_salts(rows: DataFrame, salts: str, salt_col: str) -> DataFrame:
    return rows.selectExpr("*", f"explode(sequence(0, {salts} - 1)) AS {salt_col}")
