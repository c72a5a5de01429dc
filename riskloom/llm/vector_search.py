"""Approximate nearest neighbour search over embeddings by Euclidean distance.

Vectors are hash-partitioned into shards by id, so hot buckets and duplicate vectors cannot skew a
task; queries are partitioned into blocks. Each task indexes one shard, probes it for one block,
ranks the candidates by exact distance and emits only the top k per query. All shards use the same
hash functions, so the result does not depend on the number of shards.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.sql import INFINITY
from riskloom.llm.multiprobe import LshParams
from riskloom.llm.tables import stored
from riskloom.operators.lookup import with_join_hint

# Memory budget for a shard including its index, and for a block of queries.
SHARD_BYTES = 64 << 20
# Lower bound on shard size. Shards shrink below SHARD_BYTES only to use otherwise idle cores.
MIN_SHARD_BYTES = 1 << 20

_INDEX_BYTES_PER_ROW = 512
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)
_CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    hashing: LshParams = LshParams(),
    sample_queries: int = 32,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Both inputs have a ``vec_id`` and an ``embedding``, and a query never matches its own id. The
    LSH bucket width is tuned to the target ``recall``, estimated from the exact neighbours of
    ``sample_queries`` queries. A query whose buckets hold fewer than ``k`` vectors falls back to
    exact search. Ties go to the smaller id.

    Rows with a null id, and vectors that are null, empty, all zero or have non-finite values, are
    ignored. Only vectors of the same dimension are compared. Rows that share an id count once.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = stored(_filter_valid_vectors(queries))
    sample_df = stored(queries.orderBy(F.xxhash64("vec_id")).limit(sample_queries))
    distances = (
        _search(vectors, sample_df, k, _brute_force_candidates)
        .toArrow()["distance"]
        .to_numpy()
    )
    lsh_candidates = partial(
        hashing.candidates, width=hashing.width_for(np.sort(distances), recall)
    )
    approx_df = stored(_search(vectors, queries, k, lsh_candidates))

    complete_ids_df = with_join_hint(approx_df.where(f"rank = {k}").select("query_id"))
    incomplete_df = queries.join(
        complete_ids_df, queries.vec_id == complete_ids_df.query_id, "left_anti"
    )
    if incomplete_df.isEmpty():
        return approx_df
    exact_df = _search(vectors, incomplete_df, k, _brute_force_candidates)
    return approx_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
        exact_df
    )


def find_exact_nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Run a brute-force search, as ground truth for the recall of ``find_nearest_vectors``."""
    return _search(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        k,
        _brute_force_candidates,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = f"forall(embedding, x -> abs(x) < {INFINITY})"
    return rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _brute_force_candidates(
    vectors: np.ndarray, queries: np.ndarray
) -> Iterable[np.ndarray]:
    return repeat(np.arange(len(vectors)), len(queries))


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, candidate_fn: _CandidateGenerator
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return _RESULT_SCHEMA.empty_table()
        (ids, shard_matrix), (query_ids, query_matrix) = _to_matrix(shard), _to_matrix(
            block
        )
        results = []
        for query_id, query, rows in zip(
            query_ids, query_matrix, candidate_fn(shard_matrix, query_matrix)
        ):
            rows = rows[ids[rows] != query_id]
            diffs = shard_matrix[rows]
            diffs -= query
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            top_k = _top_k_indices(distances, k)
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
        )

    total_bytes = _estimate_memory_bytes(vectors)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(total_bytes / SHARD_BYTES),
        min(n_cores, math.ceil(total_bytes / MIN_SHARD_BYTES)),
    )
    n_blocks = math.ceil(_estimate_memory_bytes(queries) / SHARD_BYTES)
    group_keys = ("shard", "block", "length")
    vector_groups = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy(*group_keys)
    query_groups = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy(*group_keys)
    neighbours_df = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, from_arrow_schema(_RESULT_SCHEMA)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank"
    )
    return neighbours_df.selectExpr("query_id", rank_expr, "vec_id", "distance").where(
        f"rank <= {k}"
    )


def _estimate_memory_bytes(rows: DataFrame) -> int:
    return (
        rows.selectExpr(f"sum(8L * size(embedding) + {_INDEX_BYTES_PER_ROW})").first()[
            0
        ]
        or 1
    )


def _partition_and_replicate(
    rows: DataFrame, partition_col: str, parts: int, replica_col: str, copies: int
) -> DataFrame:
    """Hash each row to one of ``parts`` partitions and replicate it per partition of the other side."""
    return rows.selectExpr(
        "vec_id AS id",
        "embedding AS vector",
        "size(embedding) AS length",
        f"int(pmod(xxhash64(vec_id), {parts})) AS {partition_col}",
        f"explode(sequence(0, {copies - 1})) AS {replica_col}",
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a float64 matrix."""
    ids, rows = np.unique(table["id"].to_numpy(), return_index=True)
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return ids, values.reshape(table.num_rows, -1)[rows].astype(np.float64)


def _top_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest distances, breaking ties by the lower index."""
    cutoff = np.partition(distances, k - 1)[k - 1] if len(distances) > k else np.inf
    indices = np.flatnonzero(distances <= cutoff)
    return indices[np.argsort(distances[indices], kind="stable")[:k]]
