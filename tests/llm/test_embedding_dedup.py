from itertools import pairwise

import numpy as np
import pytest

from riskpanel.llm.coarse_vectors import find_candidate_pairs, sketch_vectors
from riskpanel.llm.embedding_dedup import embedding_components
from riskpanel.llm.product_code import build_product_code, normalize_rows
from tests.builders import INF, NAN
from tests.llm.corpus import to_sorted_tuples, table
from tests.llm.graphs import min_component_ids

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
DEGENERATE_VECTORS = [
    None,
    [],
    [0.0] * 48,
    [0.0] * 48,
    [1.0, None],
    [NAN] * 48,
    [NAN] * 48,
    [INF],
]


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def build_adjacency_matrix(vectors):
    unit_vectors = normalize_rows(vectors.astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_list_decoding_matches_brute_force_filter_evaluation():
    code = build_product_code(48, filters=2500, cosine=0.9, recall=0.95, seed=3)
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(50, 48)))
    directions = (code.words[:, 0, :, :, None] + code.words[:, 1, :, None, :]).reshape(
        48, -1
    )
    np.testing.assert_allclose(np.linalg.norm(directions, axis=0), 1)
    filter_ids, offsets = code.decode(unit_vectors)
    for dot_products, (start, stop) in zip(
        unit_vectors @ directions, pairwise(offsets)
    ):
        threshold = min(code.height, 0.9 * dot_products.max())
        assert list(filter_ids[start:stop]) == list(
            np.flatnonzero(dot_products >= threshold)
        )
    assert len(filter_ids) < 0.02 * 50 * 2500


@pytest.mark.parametrize("width", [32, 64, 768])
@pytest.mark.parametrize("spread", ["standard_normal", "standard_cauchy"])
def test_sketches_keep_all_pairs_at_threshold_and_prune_most_others(width, spread):
    rng = np.random.default_rng(width)
    originals = normalize_rows(getattr(rng, spread)((300, width)))
    unit_vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.9, rng)])
    candidate_pairs = set(zip(*find_candidate_pairs(sketch_vectors(unit_vectors), 0.9)))
    assert candidate_pairs >= set(
        zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.9 - 1e-12, 1)))
    )
    assert 300 <= len(candidate_pairs) < 0.02 * 600 * 599 / 2


@pytest.mark.parametrize("tile_rows", [512, 25])
def test_degrees_and_components_match_brute_force_with_many_near_duplicates(
    spark, tile_rows
):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(200, 48)))
    tight_cluster, loose_cluster = (
        make_vectors_at_cosine(originals[[0] * n], c, rng)
        for n, c in ((150, 0.999), (30, 0.945))
    )
    chain = [originals[1:2]]
    for _ in range(6):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    below_threshold = make_vectors_at_cosine(originals[2:40], 0.895, rng)
    vectors = np.vstack(
        [
            originals,
            3 * tight_cluster,
            loose_cluster,
            *chain,
            below_threshold,
            tight_cluster[:9],
            originals[[50] * 4],
        ]
    )
    vectors = vectors.astype("f4")
    ids = [*rng.permutation(len(vectors) - 3).tolist(), None, 700, 700]
    degenerate_rows = list(enumerate(DEGENERATE_VECTORS, 800))

    adjacency = build_adjacency_matrix(vectors)
    expected = zip(ids, adjacency.sum(axis=1), min_component_ids(ids, adjacency))
    expected = [(*row, row[0] == row[2]) for row in expected] + [
        (n, 0, n, True) for n, _ in degenerate_rows
    ]
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, [*zip(ids, vectors.tolist()), *degenerate_rows]
    )
    components_df = embedding_components(
        embeddings_df, recall=0.9999, tile_rows=tile_rows
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(expected)


def test_meets_recall_target_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [originals, make_vectors_at_cosine(originals, 0.901, rng)]
    ).astype("f4")
    actual = to_sorted_tuples(
        embedding_components(
            table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
        )
    )
    degrees = np.array([row[1] for row in actual])
    true_degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.975 * true_degrees.sum()


def test_signed_zeros_are_treated_as_equal_without_broadcast_joins(spark, as_if_huge):
    as_if_huge(100)
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [1.0, 0.1])]
    )
    assert to_sorted_tuples(embedding_components(embeddings_df)) == [
        (n, 2, 1, n == 1) for n in (1, 2, 3)
    ]


def test_pads_short_vectors_and_handles_empty_input(spark):
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [(1, [1.0]), (2, [5e-30, 1e-31]), (3, [-1.0, 0.0, 0.0])],
    )
    assert to_sorted_tuples(embedding_components(embeddings_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert embedding_components(table(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
