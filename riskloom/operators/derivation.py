"""Row-level derived columns. All transforms are projections, so they also support streaming."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_columns, quoted
from riskloom.functions.values import parse_time_value, finite_or_null, safe_divide


def parse_time_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the time-formatted strings in ``columns`` into numeric values."""
    return with_columns(df, {name: parse_time_value(name) for name in columns})


def add_ratios(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Add a column ``A_per_B`` for every pair ``(A, B)``."""
    return df.selectExpr(
        "*", *(f"{safe_divide(a, b)} AS {quoted(f'{a}_per_{b}')}" for a, b in pairs)
    )


def find_columns_by_marker(columns: Iterable[str], marker: str) -> dict[str, str]:
    """Return the columns whose name contains ``marker``, keyed by the name with it removed."""
    return {name.replace(marker, "", 1): name for name in columns if marker in name}


def find_period_pairs(
    columns: Sequence[str], begin_marker: str, end_marker: str
) -> dict[str, tuple[str, str]]:
    """Map each name stem to its start and end columns. Raise ``ValueError`` on unpaired columns."""
    start_cols = find_columns_by_marker(columns, begin_marker)
    end_cols = find_columns_by_marker(columns, end_marker)
    if unpaired := sorted(
        (start_cols | end_cols)[stem] for stem in start_cols.keys() ^ end_cols.keys()
    ):
        raise ValueError(f"balance columns without a partner: {', '.join(unpaired)}")
    return {stem: (start_cols[stem], end_cols[stem]) for stem in start_cols}


def add_period_deltas(
    df: DataFrame, begin_marker: str = "_begin", end_marker: str = "_end"
) -> DataFrame:
    """Add ``STEM_delta`` (end minus start) for each column pair; null if either is missing."""
    delta_exprs = (
        f"{finite_or_null(end_col)} - {finite_or_null(start_col)} AS {quoted(f'{stem}_delta')}"
        for stem, (start_col, end_col) in find_period_pairs(
            df.columns, begin_marker, end_marker
        ).items()
    )
    return df.selectExpr("*", *delta_exprs)
