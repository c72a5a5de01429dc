"""Aggregate expressions that are exact for constant columns.

Spark's mean and standard deviation of identical values can pick up floating-point error when
partitions are merged. Dividing by such a standard deviation turns a constant column into noise.
"""


def mean(expr: str) -> str:
    """Return a SQL expression for the mean of ``expr``."""
    return f"IF(min({expr}) = max({expr}), min({expr}), avg({expr}))"


def stddev_pop_expr(expr: str) -> str:
    """Return a SQL expression for the population standard deviation of ``expr``."""
    return f"IF(min({expr}) = max({expr}), 0D, stddev_pop({expr}))"
