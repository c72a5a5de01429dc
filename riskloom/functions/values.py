"""SQL expression builders for scalar cleaning and arithmetic."""

from collections.abc import Mapping, Sequence

from riskloom.functions.sql import (
    INFINITY,
    array_literal,
    literal,
    format_literals,
    quoted,
)

_TIME_PATTERN = r"r'\A *[+-]?[0-9]+ *: *[+-]?[0-9]+ *\z'"
# Up to this many bin edges are inlined as comparisons; longer lists are searched as an array.
_MAX_INLINE_EDGES = 32


def is_finite(column: str) -> str:
    """Return a predicate that is true for finite values; false or null for NaN, infinity and null."""
    return f"abs({quoted(column)}) < {INFINITY}"


def finite_or_null(column: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(column)}, {quoted(column)}, NULL)"


def fill_null(column: str, default: str | float | None) -> str:
    """Replace nulls with the literal ``default``."""
    return f"coalesce({quoted(column)}, {literal(default)})"


def sum_columns(columns: Sequence[str]) -> str:
    """Sum the columns from left to right. The result is null if any input is null."""
    return " + ".join(map(quoted, columns))


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Compute a weighted sum of columns. Nulls propagate, so weights are never renormalized."""
    return " + ".join(
        f"{literal(float(w))} * {quoted(name)}" for name, w in weights.items()
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two columns without raising: x/0 is infinity with the sign of x, and 0/0 is null."""
    dividend = quoted(numerator)
    divisor = quoted(denominator)
    signed_infinity = f"signum({dividend}) * {INFINITY}"
    return f"nanvl(IF({divisor} = 0, {signed_infinity}, try_divide({dividend}, {divisor})), NULL)"


def rescale(column: str, offset_expr: str, scale_expr: str) -> str:
    """Compute ``(value - offset_expr) / scale_expr``. Non-null values map to 0 if the scale is 0."""
    value = quoted(column)
    return f"IF({scale_expr} = 0 AND {value} IS NOT NULL, 0D, try_divide({value} - {offset_expr}, {scale_expr}))"


def count_commas(column: str) -> str:
    """Count the ASCII commas in a string column, ignoring full-width commas."""
    text = quoted(column)
    return f"octet_length({text}) - octet_length(replace({text}, ',', ''))"


def parse_time_value(column: str) -> str:
    """Parse the first five characters as ``A:B`` into ``A * 60 + B``, or -1 if they do not match.

    The values are dates that a spreadsheet export truncated to strings like ``41:07.0``, so no
    range validation or calendar logic applies.
    """
    prefix = f"left({quoted(column)}, 5)"
    first, second = (
        f"try_cast(substring_index({prefix}, ':', {index}) AS INT)" for index in (1, -1)
    )
    return f"IF({prefix} RLIKE {_TIME_PATTERN}, {first} * 60 + {second}, -1)"


def bucketize(column: str, edges: Sequence[str | float | int]) -> str:
    """Find the bucket index by binary search: the number of ascending ``edges`` below the value.

    Buckets are right-inclusive. Nulls go to bucket 0.
    """

    def build_search_expr(low: int, high: int) -> str:
        if (mid := (low + high) // 2) == high:
            return str(low)
        is_above = f"{quoted(column)} > {literal(edges[mid])}"
        return f"IF({is_above}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    if len(edges) <= _MAX_INLINE_EDGES:
        return build_search_expr(0, len(edges))
    steps = [1 << power for power in reversed(range(len(edges).bit_length()))]
    is_edge_below = (
        f"try_element_at({array_literal(edges)}, _found + _step) < {quoted(column)}"
    )
    step_lambda = f"(_found, _step) -> IF({is_edge_below}, _found + _step, _found)"
    return f"aggregate(array({format_literals(steps)}), 0, {step_lambda})"
