"""Running totals over groups of any size.

An ordered window processes each group in a single task. To avoid this, the ordering column is
split into ranges of similar size, each range is summed independently, and only the range totals
are accumulated per group. The range boundaries come from a sample, but they only affect load
balancing: the results are always exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate, select_columns, quoted, over_clause
from riskloom.functions.values import bucketize
from riskloom.session import materialize

ROWS_PER_RANGE = 250_000
ROWS_PER_TASK = 500_000
MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 24


def repartition_by_size(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys``, targeting ``ROWS_PER_TASK`` rows each for about ``size`` total rows.

    Spark sizes partitions by compressed bytes, which can leave each task with millions of narrow
    rows to hash or sort.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(math.ceil(size / ROWS_PER_TASK), MAX_RANGES)
    return (
        rows.repartition(max(num_partitions, parallelism), *map(quoted, keys))
        if num_partitions > 1
        else rows
    )


def compute_range_boundaries(
    rows: DataFrame, group_cols: Sequence[str], column: str
) -> list:
    """Return boundaries that split a materialized DataFrame into ranges one task can sort.

    The list is empty if every group already fits in a single range.
    """
    group_sizes_df = aggregate(rows, group_cols, {"size": "count(*)"})
    max_group_size, num_rows = group_sizes_df.selectExpr(
        "max(size)", "sum(size)"
    ).first()
    if (max_group_size or 0) <= ROWS_PER_RANGE:
        return []
    num_ranges = min(MAX_RANGES, math.ceil(num_rows / ROWS_PER_RANGE))
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / num_rows)
    sample = select_columns(rows, [column]).sample(fraction, seed=0).toArrow().column(0)
    values = sorted(sample.drop_null().to_pylist())
    step = max(1, len(values) // num_ranges)
    return sorted(set(values[step - 1 : -1 : step]))


def add_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    counts: Sequence[str],
    descending: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and group total ``<name>_total`` per count.

    ``rows`` must have one row per group and value of ``order_col``. Pass an upper bound on the row
    count as ``at_most``, if known, to skip materializing and counting a small DataFrame.
    """
    edges = []
    if at_most is None or at_most > ROWS_PER_RANGE:
        rows = materialize(rows)
        edges = compute_range_boundaries(rows, group_cols, order_col)
    direction = "DESC" if descending else "ASC"
    sum_exprs = {name: f"sum({quoted(name)})" for name in counts}
    total_exprs = {
        f"{name}_total": f"{sum_exprs[name]} {over_clause(group_cols)}"
        for name in counts
    }
    if not edges:
        running_window = over_clause(group_cols, f"{quoted(order_col)} {direction}")
        running_exprs = {
            f"{name}_so_far": f"{sum_exprs[name]} {running_window}" for name in counts
        }
        return select_columns(rows, rows.columns, running_exprs | total_exprs)

    # Prepend an offset row to each range with the sum of all preceding ranges, to avoid a join.
    bucketed_df = rows.selectExpr(
        "*", f"{bucketize(order_col, edges)} AS _range", "true AS _is_data"
    )
    keys = [*group_cols, "_range"]
    range_window = over_clause(group_cols, f"_range {direction}")
    offset_exprs = {
        name: f"{sum_exprs[name]} {range_window} - {quoted(name)}" for name in counts
    }
    offsets_df = select_columns(
        aggregate(bucketed_df, keys, sum_exprs),
        keys,
        offset_exprs | total_exprs | {"_is_data": "false"},
    )
    running_window = over_clause(keys, f"_is_data, {quoted(order_col)} {direction}")
    running_exprs = {
        f"{name}_so_far": f"{sum_exprs[name]} {running_window}" for name in counts
    }
    running_exprs |= {
        name: f"first({quoted(name)}) {running_window}" for name in total_exprs
    }
    combined_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
    totals_df = select_columns(combined_df, [*rows.columns, "_is_data"], running_exprs)
    return totals_df.filter("_is_data").drop("_is_data")
