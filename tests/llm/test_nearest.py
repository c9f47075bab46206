"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuelens.llm import nearest, queries
from queuelens.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalise
from tests.llm.corpora import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict[int, np.ndarray], k: int) -> dict[int, list[int]]:
    def rank_candidates(query_id):
        return sorted(
            (vec_id for vec_id in vectors if vec_id != query_id),
            key=lambda vec_id: (-vectors[query_id] @ vectors[vec_id], vec_id),
        )

    return {
        query_id: rank_candidates(query_id)[:k]
        for query_id in vectors
        if query_id % 20 == 0
    }


def collect_ranked_neighbours(result) -> dict[int, list[int]]:
    neighbours = {}
    for query_id, rank, candidate_id, _ in sorted(result.collect()):
        neighbours.setdefault(query_id, []).append(candidate_id)
        assert rank == len(neighbours[query_id])
    return neighbours


def recall(actual: dict, expected: dict) -> float:
    return np.mean(
        [
            len({*actual[query_id]} & {*expected[query_id]}) / len(expected[query_id])
            for query_id in expected
        ]
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroids():
    rng = np.random.default_rng(1)
    points = l2_normalise(rng.standard_normal((8000, 8)))
    graph = CentroidGraph.over(fit_balanced_centroids(points, 250, rng))

    assignments = graph.assign(points, replicas=4, ratio=1.2)
    cluster_sizes = np.bincount(
        [centroid_ids[0] for centroid_ids in assignments], minlength=250
    )
    assert cluster_sizes.max() < 2 * cluster_sizes.mean()
    assert {len(centroid_ids) for centroid_ids in assignments} == {1, 2, 3, 4}
    approximate, distances = graph.search(points[:200], 16)
    exact = np.argsort(-points[:200] @ graph.centroids.T, axis=1)[:, :16]
    assert (approximate == exact).mean() > 0.98 and (np.diff(distances) >= 0).all()


def test_recall_holds_with_varying_norms_skewed_duplicates_and_many_shards(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    points = (
        centres[rng.integers(12, size=1500)] + rng.standard_normal((1500, 16))
    ) * rng.random((1500, 1))
    points[::3] = 3 * centres[0]
    embeddings = add_conflicting_columns(
        spark.createDataFrame(list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    )
    vectors = nearest.prepare_vectors(embeddings)
    query_vectors = vectors.filter(F.col("id") % 20 == 0)

    index = nearest.build_index(
        vectors, list_rows=16, sample_rows=900, shard_postings=200
    )
    probing = nearest.tune_probing(index, query_vectors, 10)
    result = nearest.find_nearest_neighbours(
        index, query_vectors, 10, probing, query_block=16
    ).cache()

    actual = collect_ranked_neighbours(result)
    expected = brute_force_top_k(dict(enumerate(points)), 10)
    assert index.postings.count() == 1500
    assert (
        recall(actual, expected) == pytest.approx(probing.recall)
        and probing.recall >= 0.96
    )
    assert actual[60] == expected[60] == [0, 3, 6, 9, 12, 15, 18, 21, 24, 27]
    assert all(
        row.score == pytest.approx(points[row.query_id] @ points[row.id], rel=1e-12)
        for row in result.collect()
    )
    probes = index.directory.probe(
        query_vectors.toArrow().combine_chunks().to_batches()[0], probing, 10
    )
    assert (
        len(probes["lists"].flatten())
        < len(expected) * len(index.directory.residents) / 2
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (1, [-1.0, 0.0]),
        (2, [2.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (3, [9.0, 9.0]),
    ]
    rows = [*valid_rows, (None, [5.0, 5.0]), *zip(range(20, 140, 20), invalid_vectors)]
    vectors = nearest.prepare_vectors(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    result = nearest.find_nearest_neighbours(
        nearest.build_index(vectors), vectors.filter(F.col("id") % 20 == 0), 20
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_query_meets_recall_target_on_stored_embeddings(spark, medium_desk):
    embeddings = spark.read.parquet(f"{medium_desk}/embeddings.parquet").collect()
    neighbours = collect_ranked_neighbours(
        queries.nearest_embeddings(spark, medium_desk)
    )
    assert {len(ids) for ids in neighbours.values()} == {20}
    assert (
        recall(
            neighbours,
            brute_force_top_k(
                {row.vec_id: np.array(row.embedding) for row in embeddings}, 20
            ),
        )
        >= 0.9
    )
