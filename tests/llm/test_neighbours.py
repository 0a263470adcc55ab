"""Tests for nearest-neighbour search, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reportlift.llm.neighbours import threshold_bitmaps, nearest_neighbours
from reportlift.llm.queries import embedding_neighbours
from tests.support.compare import collect_tuples
from tests.support.samples import sample_dir, table_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
COLUMNS = ("query_id", "rank", "vec_id", "score")


def recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Validate the scores and ranks for query IDs 0, 20, 40, ..., and return recall@k."""
    query_ids, hits = range(0, len(vectors), 20), 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        _, _, ids, actual_scores = zip(*results[i * k : (i + 1) * k])
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(actual_scores) == sorted(actual_scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return hits / len(results)


def test_recall_on_sample_embeddings(spark):
    input_dir = sample_dir("sf0.1")
    rows = sorted(table_rows(input_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            collect_tuples(embedding_neighbours(spark, input_dir), *COLUMNS),
            vectors,
            20,
        )
        >= 0.95
    )


def test_recall_with_many_blocks_clusters_and_varying_norms(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((8, 16))[
        rng.integers(0, 8, 1600)
    ] + 0.3 * rng.standard_normal((1600, 16))
    vectors *= rng.lognormal(0, 1, (1600, 1))
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    for block_rows in (50, 8192):
        neighbours_df = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=5, block_rows=block_rows
        )
        assert recall(collect_tuples(neighbours_df, *COLUMNS), vectors, 5) >= 0.95


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns({"score": lit("old"), "id": lit(0)})
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id > 3")
    assert collect_tuples(nearest_neighbours(vectors_df, queries_df), *COLUMNS) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), queries_df).collect() == []
    assert nearest_neighbours(vectors_df, queries_df.limit(0)).collect() == []


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = spark.range(900).selectExpr(
        "id AS vec_id", "array(0.1F, 0.7F, 0.3F) AS embedding"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), k=3, block_rows=200
    )
    assert collect_tuples(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("n_bitmaps", [1, 2, 16])
def test_threshold_bitmaps_matches_exact_collision_counts(n_bitmaps):
    bits = np.random.default_rng(11).random((n_bitmaps, 640)) < np.linspace(0, 1, 640)
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    for min_count in range(n_bitmaps + 1):
        assert np.array_equal(
            np.unpackbits(threshold_bitmaps(bitmaps, min_count).view(np.uint8)),
            bits.sum(axis=0) >= min_count,
        )
