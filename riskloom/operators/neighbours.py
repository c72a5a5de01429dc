"""An exact k-nearest-neighbour join that avoids a cross join.

1. Queries are deduplicated, and among donors with identical coordinates only the k smallest keys
   are kept, so a point shared by a third of the rows costs no more than any other.
2. Donors are partitioned into cells of bounded size, with boundaries estimated from a sample.
3. Each query probes its closest cell. The k-th nearest donor there bounds the search radius.
4. It then probes any other cells that intersect that radius (usually none), and the results are
   merged into the overall top k.

A probe is an equi-join on the cell. Cells with many probes are sharded across tasks to limit skew.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.functions.batches import batch_to_matrix
from riskloom.functions.sql import (
    INFINITY,
    aggregate,
    with_columns,
    format_identifiers,
    select_columns,
    quoted,
    over_clause,
)
from riskloom.operators.boxes import BoxTree, scaled_squared_norm
from riskloom.operators.relational import drop_incomplete_rows
from riskloom.session import materialize, broadcast_value

# Target cell size. Cells grow larger only once ``MAX_CELLS``, which caps the broadcast, is reached.
DONORS_PER_CELL = 60_000
MAX_CELLS = 1 << 17
VISITS_PER_TASK = 10_000

_SAMPLES_PER_CELL = 32
_LEAF_SIZE = 64
_QUERY_BATCH_SIZE = 512

_CellSelector = Callable[
    [BoxTree, np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray]
]


def nearest_neighbours(
    queries: DataFrame,
    donors: DataFrame,
    scales: Mapping[str, float],
    k: int,
    key: str = "id",
    carry: Sequence[str] = (),
    certain: int | None = None,
) -> DataFrame:
    """Return one row per distinct query point with its ``neighbours``, nearest first.

    The coordinates are the columns named in ``scales``, which must be finite; each difference is
    divided by its scale. Each neighbour contains its ``squared`` distance, its key and its
    ``carry`` columns. Ties are broken by the smaller key. If there are fewer than ``k`` donors, all
    are returned. Queries with a null coordinate are dropped.

    If ``certain`` is less than ``k``, the search is approximate and cheaper: only the nearest
    ``certain`` neighbours are guaranteed exact, and the rest are the best candidates seen so far.
    """
    coord_cols, certain = list(scales), certain or k
    rank_expr = f"row_number() {over_clause(coord_cols, quoted(key))} AS _rank"
    eligible_df = (
        select_columns(donors, [*coord_cols, key, *carry])
        .selectExpr("*", rank_expr)
        .filter(f"_rank <= {k}")
    )
    donors = materialize(with_columns(eligible_df.drop("_rank"), {"cell": "0L"}))
    coord_exprs = {name: f"double({quoted(name)})" for name in coord_cols}
    queries = select_columns(
        drop_incomplete_rows(queries, coord_cols), (), coord_exprs
    ).distinct()
    queries = with_columns(queries, {"radius": INFINITY})
    num_donors = donors.count()
    if num_donors <= DONORS_PER_CELL:
        probes = with_columns(
            queries if num_donors else queries.filter("false"), {"cell": "0L"}
        )
        return _search_cells(probes, donors, scales, k, certain, cells=1).drop("cell")

    num_cells = min(MAX_CELLS, math.ceil(num_donors / DONORS_PER_CELL))
    donors, tree = _partition_donors(donors.drop("cell"), scales, num_donors, num_cells)
    initial_probes = _route_to_cells(queries, coord_cols, tree, _find_closest_cell)
    first_pass_df = materialize(
        _search_cells(initial_probes, donors, scales, k, certain, num_cells)
    )
    nth_distance_expr = (
        f"IF(size(neighbours) < {k}, {INFINITY}, neighbours[{{}} - 1].squared)".format
    )
    bound_exprs = {
        "radius": nth_distance_expr(k),
        "reach": nth_distance_expr(certain),
        "home": "cell",
    }
    extra_probes = _route_to_cells(
        select_columns(first_pass_df, coord_cols, bound_exprs),
        coord_cols,
        tree,
        _find_cells_within_radius,
    )
    second_pass_df = _search_cells(
        extra_probes.filter("cell <> home"), donors, scales, k, certain, num_cells
    )
    top_k_expr = f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k})"
    return aggregate(
        first_pass_df.unionByName(second_pass_df),
        coord_cols,
        {"neighbours": top_k_expr},
    )


def _partition_donors(
    donors: DataFrame, scales: Mapping[str, float], size: int, cells: int
) -> tuple[DataFrame, Broadcast]:
    """Assign each donor a ``cell`` and broadcast the bounding boxes, capped by ``MAX_CELLS``."""
    coord_cols = list(scales)
    spark = donors.sparkSession
    sample_df = select_columns(donors, coord_cols).sample(
        min(1.0, cells * _SAMPLES_PER_CELL / size), seed=0
    )
    points = batch_to_matrix(sample_df.toArrow(), coord_cols)
    samples_per_cell = math.ceil(points.shape[1] / cells)
    sample_tree, _, _ = BoxTree.build(
        points, np.array(list(scales.values())), samples_per_cell
    )
    donors = materialize(
        _route_to_cells(
            donors,
            coord_cols,
            broadcast_value(spark, sample_tree),
            _find_containing_cell,
        )
    )
    min_aggs = {f"low_{i}": f"min({quoted(name)})" for i, name in enumerate(coord_cols)}
    max_aggs = {
        f"high_{i}": f"max({quoted(name)})" for i, name in enumerate(coord_cols)
    }
    bounds = aggregate(donors, ["cell"], min_aggs | max_aggs).toArrow()
    tree = sample_tree.refitted(
        bounds["cell"].to_numpy(),
        batch_to_matrix(bounds, min_aggs),
        batch_to_matrix(bounds, max_aggs),
    )
    return donors, broadcast_value(spark, tree)


def _find_containing_cell(tree, points, batch):
    return np.arange(batch.num_rows), tree.leaf_of(points)


def _find_closest_cell(tree, points, batch):
    return np.arange(batch.num_rows), tree.closest_leaf(points)


def _find_cells_within_radius(tree, points, batch):
    return tree.leaves_within(points, batch["reach"].to_numpy())[:2]


def _route_to_cells(
    rows: DataFrame,
    coord_cols: Sequence[str],
    tree: Broadcast,
    select_cells: _CellSelector,
) -> DataFrame:
    """Emit one copy of each row for every ``cell`` that ``select_cells`` assigns to it."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, cell_ids = select_cells(
                tree.value, batch_to_matrix(batch, coord_cols), batch
            )
            yield batch.take(row_indices).append_column(
                "cell", pa.array(cell_ids, pa.int64())
            )

    return rows.mapInArrow(
        route_batches, StructType([*rows.schema, StructField("cell", LongType())])
    )


def _search_cells(
    probes: DataFrame,
    donors: DataFrame,
    scales: Mapping[str, float],
    k: int,
    certain: int,
    cells: int,
) -> DataFrame:
    """Find each probe's nearest donors within its cell and ``radius``; drop unmatched probes."""
    coord_cols = list(scales)
    scale_values = np.array(list(scales.values()))
    payload_dtypes = [
        (name, dtype)
        for name, dtype in donors.dtypes
        if name not in (*coord_cols, "cell")
    ]

    def search_shard(probe_table, donor_table):
        donor_table = donor_table.sort_by(payload_dtypes[0][0]).combine_chunks()
        radii = probe_table["radius"].to_numpy()
        probe_idx, donor_idx, sq_dists = _find_k_nearest(
            batch_to_matrix(probe_table, coord_cols),
            radii,
            batch_to_matrix(donor_table, coord_cols),
            scale_values,
            k,
            certain,
        )
        fields = {
            name: donor_table[name].chunk(0).take(donor_idx)
            for name, _ in payload_dtypes
        }
        neighbours = pa.StructArray.from_arrays(
            [sq_dists, *fields.values()], ["squared", *fields]
        )
        matched_idx, offsets = np.unique(probe_idx, return_index=True)
        neighbour_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(probe_idx)), neighbours
        )
        return (
            probe_table.select([*coord_cols, "cell"])
            .take(matched_idx)
            .append_column("neighbours", neighbour_lists)
        )

    probes = materialize(select_columns(probes, [*coord_cols, "radius", "cell"]))
    shard_count_agg = {"shards": f"int(ceil(count(*) / {VISITS_PER_TASK}))"}
    shard_counts_df = F.broadcast(aggregate(probes, ["cell"], shard_count_agg))
    num_partitions = max(probes.sparkSession.sparkContext.defaultParallelism, 3 * cells)

    def group_by_shard(rows: DataFrame, shard_expr: str):
        rows = select_columns(
            rows.join(shard_counts_df, "cell"), rows.columns, {"shard": shard_expr}
        )
        return rows.repartition(num_partitions, "cell", "shard").groupBy(
            "cell", "shard"
        )

    payload_ddl = ", ".join(
        f"{quoted(name)}: {dtype}" for name, dtype in payload_dtypes
    )
    schema_fields = [f"{quoted(name)} DOUBLE" for name in coord_cols]
    schema_fields += [
        "cell BIGINT",
        f"neighbours ARRAY<STRUCT<squared: DOUBLE, {payload_ddl}>>",
    ]
    return (
        group_by_shard(probes, f"pmod(hash({format_identifiers(coord_cols)}), shards)")
        .cogroup(group_by_shard(donors, "explode(sequence(0, shards - 1))"))
        .applyInArrow(search_shard, ", ".join(schema_fields))
    )


def _find_k_nearest(
    queries: np.ndarray,
    radii: np.ndarray,
    donors: np.ndarray,
    scales: np.ndarray,
    k: int,
    certain: int,
) -> tuple[np.ndarray, ...]:
    """Return query indices, donor indices and squared distances for each query's top ``k`` donors.

    Ties are broken by the lower donor index.
    """
    tree, order, (starts, stops) = BoxTree.build(donors, scales, _LEAF_SIZE)
    donors, results = donors.take(order, axis=1), []
    window_size = min(len(order), 2 * (k + _LEAF_SIZE))
    for batch_start in range(0, queries.shape[1], _QUERY_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        points, radius = queries[:, batch_slice], radii[batch_slice]
        # Scan a window of donors around each query's closest leaf first to bound the search radius.
        window_start = np.clip(
            starts[tree.closest_leaf(points)] - window_size // 3,
            0,
            len(order) - window_size,
        )
        window_donors = donors.take(
            window_start[:, None] + np.arange(window_size), axis=1
        )
        window_sq_dists = scaled_squared_norm(
            points[:, :, None] - window_donors, scales
        )
        search_radius = radius
        if window_size >= k:
            ranks = [certain - 1, k - 1]
            search_radius, radius = np.minimum(
                radius, np.partition(window_sq_dists, ranks)[:, ranks].T
            )
        query_idx, offset = np.nonzero(window_sq_dists <= radius[:, None])
        window_matches = (
            query_idx,
            window_start[query_idx] + offset,
            window_sq_dists[query_idx, offset],
        )

        query_idx, leaves, _ = tree.leaves_within(points, search_radius)
        leaf_sizes = stops[leaves] - starts[leaves]
        query_idx = np.repeat(query_idx, leaf_sizes)
        donor_idx = np.arange(len(query_idx)) + np.repeat(
            stops[leaves] - np.cumsum(leaf_sizes), leaf_sizes
        )
        outside_window = (donor_idx < window_start[query_idx]) | (
            donor_idx >= window_start[query_idx] + window_size
        )
        query_idx, donor_idx = query_idx[outside_window], donor_idx[outside_window]
        sq_dists = scaled_squared_norm(
            (a[query_idx] - b[donor_idx] for a, b in zip(points, donors)), scales
        )
        leaf_matches = (
            values[sq_dists <= radius[query_idx]]
            for values in (query_idx, donor_idx, sq_dists)
        )

        query_idx, donor_idx, sq_dists = map(
            np.concatenate, zip(window_matches, leaf_matches)
        )
        nearest = np.lexsort((order[donor_idx], sq_dists, query_idx))
        nearest = nearest[
            np.arange(len(nearest))
            - np.searchsorted(query_idx[nearest], query_idx[nearest])
            < k
        ]
        results.append(
            (
                batch_start + query_idx[nearest],
                order[donor_idx[nearest]],
                sq_dists[nearest],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
