"""Deterministic hash-based data splits.

Rows are assigned by hashing the seed and the row key. This needs no shuffle, is independent of row
order and partitioning, and is stable when tasks are retried or other rows are added or removed.
"""

from collections.abc import Iterable

from riskloom.functions.sql import format_literals, quoted

_NUM_HASH_BUCKETS = 1_000_000_000


def _hash_bucket_expr(key_col: str, seed: int | str, num_buckets: int) -> str:
    return f"pmod(xxhash64(bigint({seed}), {quoted(key_col)}), {num_buckets})"


def is_held_out(key_col: str, seed: int | str, fraction: float) -> str:
    """Return a predicate matching about ``fraction`` of keys. ``seed`` may be a SQL expression."""
    return f"{_hash_bucket_expr(key_col, seed, _NUM_HASH_BUCKETS)} < {round(fraction * _NUM_HASH_BUCKETS)}"


def held_out_seeds_expr(key_col: str, seeds: Iterable[int], fraction: float) -> str:
    """Return an expression for the sorted array of seeds under which the row is held out."""
    seeds_array = f"array({format_literals(sorted(set(seeds)))})"
    return f"filter({seeds_array}, _seed -> {is_held_out(key_col, '_seed', fraction)})"


def random_fold_expr(key_col: str, seed: int, num_folds: int) -> str:
    """Return an expression that assigns a pseudorandom fold from 0 to ``num_folds - 1``."""
    return f"int({_hash_bucket_expr(key_col, seed, num_folds)})"


def modulo_fold_expr(key_col: str, num_folds: int) -> str:
    """Return a fold expression that other systems can reproduce: the key modulo ``num_folds``."""
    return f"int(pmod({quoted(key_col)}, {num_folds}))"
