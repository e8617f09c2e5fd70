"""Test approximate nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pulseward.llm import queries
from pulseward.llm.neighbours import (
    BandedHash,
    CrossPolytopeHash,
    find_nearest_neighbours,
    pseudo_rotate,
)
from tests.llm.support import load_sample_rows, with_clashing_columns
from tests.support import data_dir

pytestmark = pytest.mark.side_by_side


def embeddings(spark, rows):
    columns = pa.array([row[0] for row in rows], pa.int64()), pa.array(
        [row[1] for row in rows], pa.list_(pa.float64())
    )
    return spark.createDataFrame(pa.table(list(columns), ["vec_id", "embedding"]))


def measure_recall(results, vectors, query_ids, k):
    """Validate each query's ranks, ordering and scores, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == sorted(query_ids)
    for query_id, rows in results_by_query.items():
        scores = dict(
            zip(
                ids.tolist(),
                np.cumsum(matrix * vectors[query_id], axis=1)[:, -1].tolist(),
            )
        )
        exact_ranking = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        actual_ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(
            range(1, k + 1)
        ) and actual_ids == sorted(actual_ids, key=exact_ranking.index)
        assert [row.score for row in rows] == [scores[vec_id] for vec_id in actual_ids]
        hits += len(set(actual_ids) & set(exact_ranking[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in load_sample_rows("embeddings", "sf0.1")
    }
    results = queries.find_similar_vectors(spark, data_dir("sf0.1")).collect()
    assert (
        measure_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.95
    )


def test_recall_beyond_tuning_sample_with_varied_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 12)) * rng.uniform(0.2, 5, size=(3000, 1))
    matrix[::3] = matrix[0] * 2
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, list(vectors.items()))
    results = find_nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), k=5, sample_queries=100, bucket_rows=4
    ).collect()
    assert measure_recall(results, vectors, range(0, 3000, 10), 5) >= 0.9


def test_finds_high_norm_outliers(spark):
    matrix = np.random.default_rng(2).normal(size=(2000, 12))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[:3] *= [[1e60], [1e3], [50]]
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, list(vectors.items()))

    results = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), k=5, tables=3
    ).collect()
    assert measure_recall(results, vectors, range(0, 2000, 20), 5) == pytest.approx(
        results[0].sample_recall
    )
    aligned_query_ids = {
        query_id for query_id in range(20, 2000, 20) if matrix[query_id] @ matrix[0] > 0
    }
    assert (
        results[0].sample_recall >= 0.97
        and {row.query_id for row in results if row.vec_id == 0} == aligned_query_ids
    )


@pytest.mark.parametrize("n_long", [3, 201, 1000])
def test_high_norm_vectors_do_not_cause_bucket_skew(n_long):
    rng = np.random.default_rng(3)
    matrix = (
        rng.normal(size=(200, 64))[rng.integers(200, size=20_000)]
        + rng.normal(size=(20_000, 64)) / 4
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[:n_long] *= 10
    hasher = BandedHash(
        [(0, 10, n_long), (5, 1, len(matrix) - n_long)],
        64,
        tables=8,
        bucket_rows=256,
        seed=0,
    )
    buckets = hasher.buckets(matrix, 5 * (np.arange(len(matrix)) >= n_long))[:, :, 0]
    query_vectors = matrix[-200:]
    nearest = np.argsort(-query_vectors @ matrix.T)[:, :20].ravel()
    probe_counts, recall = hasher.tune(
        query_vectors, np.repeat(np.arange(200), 20), buckets[nearest], 0.97
    )
    bucket_sizes = np.bincount(buckets.ravel(), minlength=1 << 16)
    assert recall >= 0.97 and bucket_sizes.max() < len(matrix) / 10
    assert bucket_sizes[hasher.probes(query_vectors, probe_counts)].sum() / len(
        query_vectors
    ) < 0.2 * len(matrix)


def test_splitting_skewed_buckets_preserves_results(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 6))
    matrix[::3] = 3 + rng.normal(size=(300, 6)) / 1000
    df = embeddings(spark, list(enumerate(matrix.tolist())))
    unsplit_results, split_results = (
        sorted(
            find_nearest_neighbours(
                df, df.where("vec_id % 2 = 0"), k=5, tables=2, part_bytes=size
            ).collect()
        )
        for size in (1 << 20, 2000)
    )
    assert len(unsplit_results) == 450 * 5 and split_results == unsplit_results


def test_handles_invalid_vectors_missing_dimensions_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [2.0]),
        (3, [0.0, 2.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(embeddings(spark, rows))
    results = find_nearest_neighbours(
        df, df.where("vec_id = 1 OR vec_id >= 10")
    ).collect()
    assert sorted(row[:4] for row in results) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).collect()
        == []
    )


def test_rotation_matches_hadamard_transform_and_probes_cover_all_buckets():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 3))
    signs = rng.choice([-0.5, 0.5], size=(1, 4, 1))
    hadamard = np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]])
    assert np.allclose(
        pseudo_rotate(points, signs),
        np.pad(points, ((0, 0), (0, 1))) * signs.ravel() @ hadamard,
        atol=1e-6,
    )

    hasher = CrossPolytopeHash(3, 1.0, tables=2, bits=8, seed=0)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    probes = hasher.probes(unit_vectors, hasher.buckets_per_table)
    assert (probes[:, :, :1] == hasher.buckets(unit_vectors)).all() and sorted(
        probes[0].ravel()
    ) == list(range(2 * 256))
