import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskpanel.llm import pivot_search
from tests.builders import INF, NAN
from tests.llm.corpus import to_sorted_tuples, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    (900, None),
    (905, [1.0, None]),
    (910, [NAN, 1.0]),
    (915, [-INF]),
    (920, []),
]


def run_search(spark, rows, **options):
    vector_col = pivot_search.quantize(col("embedding"))
    vectors_df = table(spark, EMBEDDINGS_SCHEMA, rows).withColumn("vector", vector_col)
    return to_sorted_tuples(
        pivot_search.top_inner_products(vectors_df, col("vec_id") % 5 == 0, **options)
    )


def brute_force_top_k(rows, k):
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    hits = []
    for i, (query_id, query) in enumerate(quantized_rows):
        candidates = quantized_rows[:i] + quantized_rows[i + 1 :]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, x)), vec_id) for vec_id, x in candidates
        )
        if query_id % 5 == 0:
            hits += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
            ]
    return to_sorted_tuples(hits)


@pytest.mark.parametrize(
    "blocks", [{}, {"block_rows": 90, "block_queries": 30, "pivots": 3}]
)
def test_results_match_brute_force_with_ties_duplicates_and_invalid_vectors(
    spark, blocks
):
    rng = np.random.default_rng(0)
    scaled_vectors = rng.normal(size=(200, 4)) * rng.lognormal(size=(200, 1))
    vectors = np.vstack(
        [scaled_vectors, rng.integers(-1, 2, (100, 4)), np.ones((100, 4))]
    ).astype("f4")
    rows = [
        *enumerate(vectors.tolist()),
        (5, vectors[5].tolist()),
        (-5, [9.0]),
        (400, [0.0] * 4),
    ]
    invalid_rows = [*INVALID_EMBEDDINGS, (None, [1.0] * 4), (925, [1e30] * 4)]
    assert run_search(spark, rows + invalid_rows, **blocks) == brute_force_top_k(
        rows, 10
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(n, [0.5 - n, 1.0]) for n in range(count)]
    assert run_search(spark, rows) == brute_force_top_k(rows, 10)


def test_upper_bounds_hold_and_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (20, 64))
    vectors = centroids[rng.integers(20, size=4000)] + rng.integers(-30, 30, (4000, 64))
    pivots = pivot_search.choose_pivots(vectors[:500].astype(float), 32)
    distances = pivot_search.pivot_distances(vectors, pivots)
    for query, query_distances in zip(vectors[:20], distances):
        upper_bounds = pivot_search.score_upper_bounds(query_distances, distances.T)
        exact_scores = vectors @ query
        _, top_scores, num_scored = pivot_search.find_top_k(
            query, vectors, upper_bounds, 10
        )
        assert (upper_bounds >= exact_scores).all() and num_scored < 0.2 * len(vectors)
        assert list(top_scores) == sorted(exact_scores, reverse=True)[:10]
