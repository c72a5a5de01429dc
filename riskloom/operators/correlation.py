"""Pearson correlation for many column pairs, using pairwise-complete observations.

Each task reduces its rows to per-pair counts, means and centred sums with a few matrix products,
and Spark pools these moments. Centred sums stay precise when values are large relative to their
spread, and are exactly zero for a constant column, whose correlation is then null.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.batches import batch_to_matrix
from riskloom.functions.sql import aggregate, format_literals, select_columns, quoted
from riskloom.functions.values import is_finite
from riskloom.operators import lookup
from riskloom.session import materialize

# Maximum number of series per tile. A task processes one pair of tiles at a time.
SERIES_PER_TILE = 512

_BYTES_PER_PAIR = 64
_MOMENT_SCHEMA = (
    "x INT, y INT, n BIGINT, mean_x DOUBLE, mean_y DOUBLE, "
    "spread_x DOUBLE, spread_y DOUBLE, joint DOUBLE"
)
# A centred sum below this fraction of the raw sum has lost precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _Moments(NamedTuple):
    """Pairwise moments as square matrices.

    ``mean[x, y]`` and ``spread[x, y]`` (the sum of squared deviations) describe x over the rows
    where y is also present. ``joint`` is the co-moment.
    """

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    joint: np.ndarray


def _compute_moments(values: np.ndarray) -> _Moments:
    is_present = np.isfinite(values)
    centres = np.array(
        [_upper_median(series[mask]) for series, mask in zip(values, is_present)]
    )[:, None]
    shifted = np.where(is_present, values - centres, 0.0)
    weights = is_present.astype(float)
    n = weights @ weights.T
    sums = shifted @ weights.T
    sum_squares = shifted**2 @ weights.T
    shifted_mean = sums / np.maximum(n, 1)
    mean = centres + shifted_mean
    m2 = sum_squares - sums * shifted_mean
    comoment = shifted @ shifted.T - sums * shifted_mean.T
    is_imprecise = m2 < _CANCELLATION_THRESHOLD * sum_squares
    for x, y in np.argwhere(np.triu(is_imprecise | is_imprecise.T)):
        pair = values[[x, y]][:, is_present[x] & is_present[y]]
        offsets = pair - pair[:, :1]
        mean[x, y], mean[y, x] = pair[:, 0] + offsets.mean(axis=1)
        offsets -= offsets.mean(axis=1, keepdims=True)
        (m2[x, y], comoment[x, y]), (comoment[y, x], m2[y, x]) = offsets @ offsets.T
    return _Moments(n, mean, m2, comoment)


def _upper_median(values: np.ndarray) -> float:
    return (
        np.partition(values, len(values) // 2)[len(values) // 2] if len(values) else 0.0
    )


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    n = first.n + second.n
    delta = np.where(first.n * second.n > 0, second.mean - first.mean, 0.0)
    weight = second.n / np.maximum(n, 1)
    return _Moments(
        n,
        np.where(first.n > 0, first.mean + delta * weight, second.mean),
        first.spread + second.spread + delta**2 * first.n * weight,
        first.joint + second.joint + delta * delta.T * first.n * weight,
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_moments(batch_to_matrix(batch, range(batch.num_columns)))
        for batch in batches
    )
    if first := next(batch_moments, None):
        yield _moments_to_batch(
            reduce(_merge_moments, batch_moments, first), np.arange(len(first.n))
        )


def _moments_to_batch(
    moments: _Moments, indices: np.ndarray, pair_mask=True
) -> pa.RecordBatch:
    """Return one row per non-empty pair in ``pair_mask``, identified by its ``indices``."""
    n, mean, m2, comoment = moments
    x, y = np.nonzero(np.triu(n * pair_mask))
    return pa.record_batch(
        {
            "x": indices[x].astype(np.int32),
            "y": indices[y].astype(np.int32),
            "n": n[x, y].astype(np.int64),
            "mean_x": mean[x, y],
            "mean_y": mean[y, x],
            "spread_x": m2[x, y],
            "spread_y": m2[y, x],
            "joint": comoment[x, y],
        }
    )


def _compute_tile_moments(
    names: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute moments per pair of tiles from rows that hold arrays of (series, value) structs."""
    for (entries,) in (batch.columns for batch in batches):
        series, values = (field.to_numpy() for field in entries.flatten().flatten())
        row_idx = np.arange(len(entries)).repeat(entries.value_lengths().to_numpy())
        series_idx = names.searchsorted(series)
        tiles = series_idx // SERIES_PER_TILE
        for tile_x, tile_y in combinations_with_replacement(np.unique(tiles), 2):
            in_tiles = (tiles == tile_x) | (tiles == tile_y)
            present_idx = np.unique(series_idx[in_tiles])
            matrix = np.full((len(present_idx), len(entries)), np.nan)
            matrix[
                present_idx.searchsorted(series_idx[in_tiles]), row_idx[in_tiles]
            ] = values[in_tiles]
            pair_mask = np.outer(
                *(present_idx // SERIES_PER_TILE == tile for tile in (tile_x, tile_y))
            )
            yield _moments_to_batch(_compute_moments(matrix), present_idx, pair_mask)


def pool_moments(moments_df: DataFrame, names: Sequence[str | int]) -> DataFrame:
    """Combine partial moments into a correlation matrix. ``moments_df`` is scanned twice.

    Each input row holds partial moments for a pair of indices ``x <= y`` into ``names``. The result
    has one row per ordered pair, with its indices, ``column_x``, ``column_y``, ``n`` and ``r``.
    """
    moments_df = moments_df.filter("n > 0")
    num_columns = len(names)
    join_hint = (
        "broadcast"
        if _BYTES_PER_PAIR * num_columns**2 / 2 <= lookup.BROADCAST_BYTES
        else "merge"
    )
    mean_exprs = {
        f"centre_{side}": f"""IF(min(mean_{side}) = max(mean_{side}), min(mean_{side}),
                                 sum(n * mean_{side}) / sum(n))""" for side in "xy"
    }
    means_df = aggregate(moments_df, ["x", "y"], mean_exprs).hint(join_hint)
    delta_x = "(mean_x - centre_x)"
    delta_y = "(mean_y - centre_y)"
    r = f"""try_divide(sum(joint + n * {delta_x} * {delta_y}),
                       sqrt(sum(spread_x + n * {delta_x} * {delta_x}))
                       * sqrt(sum(spread_y + n * {delta_y} * {delta_y})))"""
    pooled_df = aggregate(
        moments_df.join(means_df, ["x", "y"]), ["x", "y"], {"n": "sum(n)", "r": r}
    )
    index_exprs = {"x": f"int(id DIV {num_columns})", "y": f"int(id % {num_columns})"}
    indices_df = select_columns(
        moments_df.sparkSession.range(num_columns**2), (), index_exprs
    )
    pairs_df = indices_df.selectExpr(
        "*", "least(x, y) AS low", "greatest(x, y) AS high"
    )
    return select_columns(
        pairs_df.join(
            pooled_df.toDF("low", "high", "n", "r").hint(join_hint),
            ["low", "high"],
            "left",
        ),
        ("x", "y"),
        {
            "column_x": f"array({format_literals(names)})[x]",
            "column_y": f"array({format_literals(names)})[y]",
            "n": "coalesce(n, 0)",
            "r": "IF(r IS NULL OR isnan(r), NULL, IF(x = y, 1D, greatest(-1D, least(1D, r))))",
        },
    )


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for each ordered column pair, ignoring null, NaN and infinities."""
    moments_df = select_columns(df, columns).mapInArrow(
        _compute_partition_moments, _MOMENT_SCHEMA
    )
    return pool_moments(materialize(moments_df), columns)


def pearson_matrix_from_long(
    df: DataFrame, key_col: str, series_col: str, value_col: str
) -> DataFrame:
    """Compute ``pearson_matrix`` for a long-format table with a row per key and numeric series ID.

    Each key's values are collected once into an array, which avoids generating a row per key and
    series pair. This step also drops duplicate rows.
    """
    names = sorted(
        name for (name,) in select_columns(df, [series_col]).distinct().collect()
    )
    agg_exprs = {
        "cells": f"collect_set(struct({quoted(series_col)}, {quoted(value_col)}))"
    }
    arrays_df = aggregate(df.filter(is_finite(value_col)), [key_col], agg_exprs).select(
        "cells"
    )
    moments_df = arrays_df.mapInArrow(
        partial(_compute_tile_moments, np.array(names)), _MOMENT_SCHEMA
    )
    return pool_moments(materialize(moments_df), names)
