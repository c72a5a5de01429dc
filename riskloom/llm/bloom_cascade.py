"""Exact set membership using a Bloom filter cascade (Larisch et al. 2017), in Spark SQL.

The first level encodes the member keys. The second encodes the first level's false positives within
the key universe, the third encodes the member keys that pass the second, and so on until no false
positives remain. A key in the universe is a member if and only if it passes an odd number of
consecutive levels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from riskloom.functions.sql import aggregate, with_columns
from riskloom.llm.tables import MaterializeFn, scratch, build_shared_array, stored
from riskloom.operators.lookup import with_join_hint

# Every task receives the whole cascade. This limit fits about 100 million member keys.
MAX_BYTES = 256 << 20
# Bounds each level's false positive rate at about 2 ** -MIN_HASHES.
MIN_HASHES = 6


class BloomLevel(NamedTuple):
    """A Bloom filter with ``words`` 64-bit words and ``hashes`` hash functions seeded by ``seed``."""

    seed: int
    hashes: int
    words: int


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels, with their bitsets concatenated into a single array."""

    levels: Sequence[BloomLevel]
    bits: Column

    def keep_listed(self, rows: DataFrame) -> DataFrame:
        """Filter each row's ``keys`` array down to the member keys, without a join."""
        level_structs, bit_offset = [], 0
        for depth, (seed, num_hashes, num_words) in enumerate(self.levels):
            fields = f"{seed} AS seed, {num_hashes} AS hashes, {num_words}L AS words, {bit_offset}L AS start"
            level_structs.append(f"struct({depth} AS depth, {fields})")
            bit_offset += 64 * num_words
        positions = _bit_positions_expr("k", "l.seed", "l.hashes", "l.words")
        might_contain = f"forall({positions}, p -> getbit(bits[int((l.start + p) DIV 64)], int(p % 64)) = 1)"
        step_lambda = f"(n, l) -> IF(n = l.depth AND {might_contain}, n + 1, n)"
        members_expr = f"filter(keys, k -> aggregate(array({', '.join(level_structs)}), 0, {step_lambda}) % 2 = 1)"
        return with_columns(
            rows.withColumn("bits", self.bits), {"keys": members_expr}
        ).drop("bits")


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
    """Build a cascade that separates the ``key`` values in ``members_df`` from all other keys.

    ``universe_df`` has a ``keys`` array column and may contain duplicates. Lookups of keys outside
    this universe may be incorrect.
    """
    with scratch(members_df.sparkSession) as materialize_fn:
        include_df = materialize_fn(members_df.select("key").distinct())
        num_keys = include_df.count()
        num_lookups = universe_df.selectExpr("sum(size(keys))").first()[0] or 0
        # Size the first level to produce about as many false positives as there are member keys.
        num_hashes = max(
            MIN_HASHES, round(math.log2(1 + num_lookups / max(1, num_keys)))
        )
        filters, probe_df = {}, universe_df.select("keys")
        while num_keys or not filters:
            level = BloomLevel(
                len(filters),
                num_hashes,
                1 + int(num_keys * num_hashes / math.log(2)) // 64,
            )
            filters[level] = materialize_fn(_build_filter_words(include_df, level))
            matched_df = _assemble_cascade(
                {level: filters[level]}, materialize_fn
            ).keep_listed(probe_df)
            false_positives_df = (
                matched_df.selectExpr("explode_outer(keys) AS key").dropna().distinct()
            )
            if not level.seed:
                false_positives_df = false_positives_df.join(
                    with_join_hint(include_df), "key", "left_anti"
                )
            include_df, probe_df = materialize_fn(
                false_positives_df
            ), include_df.selectExpr("array(key) AS keys")
            num_keys, num_hashes = include_df.count(), MIN_HASHES
        return _assemble_cascade(filters, stored)


def _bit_positions_expr(
    key: str, seed: int | str, num_hashes: int | str, num_words: int | str
) -> str:
    return f"transform(sequence(1, {num_hashes}), h -> pmod(xxhash64({seed}, h, {key}), 64L * {num_words}))"


def _build_filter_words(keys: DataFrame, level: BloomLevel) -> DataFrame:
    positions_df = keys.selectExpr(
        f"explode({_bit_positions_expr('key', *level)}) AS place"
    )
    bitmasks_df = positions_df.selectExpr(
        "place DIV 64 AS slot", "shiftleft(1L, int(place % 64)) AS value"
    )
    return aggregate(bitmasks_df, ["slot"], {"value": "bit_or(value)"})


def _assemble_cascade(
    filters: dict[BloomLevel, DataFrame], materialize_fn: MaterializeFn
) -> BloomCascade:
    level_dfs, total_words = [], 0
    for level, words_df in filters.items():
        level_dfs.append(words_df.selectExpr(f"slot + {total_words} AS slot", "value"))
        total_words += level.words
    if 8 * total_words > MAX_BYTES:
        raise ValueError(
            f"the list needs a filter of {8 * total_words} bytes; apply it in parts"
        )
    bits = build_shared_array(
        reduce(DataFrame.union, level_dfs), total_words, "bit_or(value)", materialize_fn
    )
    return BloomCascade(tuple(filters), bits)
