import math

import numpy as np
import pytest

from riskloom.llm import vector_search
from riskloom.llm.multiprobe import LshParams
from riskloom.llm.vector_search import find_exact_nearest_vectors, find_nearest_vectors
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(count // 40, 24))
    return centroids.repeat(40, axis=0) + 0.2 * rng.normal(size=(count, 24))


def test_perturbations_are_valid_and_start_with_nearest_boundaries():
    perturbations = LshParams().perturbations
    assert [probe.nonzero()[0].tolist() for probe in perturbations[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert len(np.unique(perturbations, axis=0)) == LshParams().probes
    assert len(LshParams(projections=2).perturbations) == 3 * 3


def test_multiprobe_improves_recall_with_few_candidates():
    points = make_clustered_vectors(4000)
    distances = np.linalg.norm(points[::40, None] - points, axis=2)
    true_neighbours = distances.argsort(axis=1)[:, 1:11]
    bucket_width = LshParams().width_for(np.sort(distances)[:, 1:11].ravel(), 0.95)

    def evaluate_search(params):
        candidates = list(params.candidates(points, points[::40], bucket_width))
        return (
            np.mean(list(map(np.isin, true_neighbours, candidates))),
            np.mean(list(map(len, candidates))) / 4000,
        )

    recall, candidate_fraction = evaluate_search(LshParams())
    assert recall == pytest.approx(0.95, abs=0.03) and candidate_fraction < 0.02
    assert evaluate_search(LshParams(probes=1))[0] < 0.6


def test_recall_and_distances_are_independent_of_shard_count(spark, monkeypatch):
    points = make_clustered_vectors(1200)
    points[800:] = points[800]
    vectors_df = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    ground_truth = set()
    for query_id in range(0, 1200, 10):
        ranked_ids = np.linalg.norm(points - points[query_id], axis=1).argsort(
            kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:10]
        }
    assert {
        (r.query_id, r.vec_id)
        for r in find_exact_nearest_vectors(vectors_df, queries_df).collect()
    } == ground_truth

    results = sorted(find_nearest_vectors(vectors_df, queries_df).collect())
    assert (
        len(results) == 1200
        and len(ground_truth & {(r.query_id, r.vec_id) for r in results}) > 0.93 * 1200
    )
    exact_distances = [
        math.dist(points[row.query_id], points[row.vec_id]) for row in results
    ]
    assert [row.distance for row in results] == pytest.approx(
        exact_distances, rel=1e-12
    )
    monkeypatch.setattr(vector_search, "SHARD_BYTES", 60_000)
    assert sorted(find_nearest_vectors(vectors_df, queries_df).collect()) == results


def test_handles_invalid_vectors_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (1, [1.0, -1.0]),
        (3, [1e9, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [1.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    results = find_nearest_vectors(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    ).collect()
    assert sorted(results) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1e9 - 1)]
    assert find_nearest_vectors(vectors_df.limit(0), vectors_df.limit(0)).isEmpty()
