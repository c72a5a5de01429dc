"""Helpers for building SQL with safely escaped identifiers and literals.

Tables in this project have up to a hundred computed columns. Passing each as a SQL string costs a
single JVM call, whereas building it from Column objects costs dozens.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('inf')"

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .:-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | float | int | None) -> str:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def format_literals(values: Iterable[str | float | int | None]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def array_literal(values: Sequence[str | float | int]) -> str:
    """Format a SQL array literal. Floats are serialized as one string that Spark parses once."""
    if all(isinstance(value, float) for value in values):
        serialized = ",".join(repr(float(value)) for value in values)
        return f"CAST(split('{serialized}', ',') AS ARRAY<DOUBLE>)"
    return f"array({format_literals(values)})"


def over_clause(partition_by: Sequence[str], order_by: str | None = None) -> str:
    """Build an ``OVER`` clause. The frame is the whole partition, or cumulative with ``order_by``."""
    clauses = (
        [f"PARTITION BY {format_identifiers(partition_by)}"] if partition_by else []
    )
    if order_by:
        clauses.append(f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING")
    return f"OVER ({' '.join(clauses)})"


def select_columns(
    df: DataFrame, keep_cols: Iterable[str], exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``keep_cols`` followed by ``exprs``, which replace columns of the same name.

    A repeated name keeps the position of its first occurrence.
    """
    projection = {name: quoted(name) for name in keep_cols}
    projection |= {
        name: f"{expr} AS {quoted(name)}" for name, expr in (exprs or {}).items()
    }
    return df.selectExpr(*projection.values())


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return select_columns(df, df.columns, exprs)


def aggregate(
    df: DataFrame, group_cols: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Group by columns and compute named aggregates."""
    aggregates = [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]
    return df.groupBy(*map(quoted, group_cols)).agg(*aggregates)
