from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm import shingles, text_dedup
from riskpanel.llm.chosen_path import ChosenPathForest
from riskpanel.llm.text_dedup import drop_near_duplicates, text_components
from riskpanel.session import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    replace_random_words,
    to_sorted_tuples,
    make_random_text,
    table,
)
from tests.llm.graphs import min_component_ids


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(rows, shingle_size, threshold_pct):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    intersections = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    sizes = np.array([*map(len, shingle_sets)])
    adjacency = (intersections > 0) & (
        100 * intersections >= threshold_pct * (sizes[:, None] + sizes - intersections)
    )
    component_rows = zip(ids, sizes, min_component_ids(ids, adjacency))
    return to_sorted_tuples(
        (*row, row[0] is not None and row[0] == row[2]) for row in component_rows
    )


def make_numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def make_corpus():
    original = make_random_text(150, 0)
    texts = [
        original,
        *(replace_random_words(original, 1 + n % 6, n) for n in range(120)),
    ]
    texts += [
        f"{make_random_text(60, 1)} {make_random_text(25, 100 + n)}" for n in range(60)
    ]
    texts += [
        make_random_text(200, 2),
        make_random_text(200, 2).upper().replace("É", "é").replace("Ö", "ö") + "\n",
    ] * 20
    for step in range(8):
        texts.append(replace_random_words(texts[-1], 4, 500 + step))
    # Boundary cases for a 0.85 Jaccard threshold: 17/20 shared shingles meets it, 11/13 does not.
    texts += [
        make_numbered_words(22),
        make_numbered_words(19),
        make_numbered_words(15),
        make_numbered_words(13),
        "two words",
        "TWO\twords",
    ]
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    return [
        *zip(ids, texts),
        *EDGE_CASE_DOCS,
        (9009, replace_random_words(EDGE_CASE_DOCS[-1][1], 500, 1)),
    ]


@pytest.mark.parametrize("leaf_sets", [256, 16], ids=["small nodes", "crowded nodes"])
def test_components_match_brute_force(spark, leaf_sets):
    rows = make_corpus()
    forest = ChosenPathForest(leaf_sets=leaf_sets)
    components_df = text_components(table(spark, DOCS_SCHEMA, rows), 3, 0.85, forest)
    assert to_sorted_tuples(components_df) == brute_force_dedup(rows, 3, 85)


def test_nodes_skewed_by_shared_template_split_deeper_without_missing_duplicates(
    spark, monkeypatch
):
    pages = [
        f"{make_random_text(70, 1)} {make_random_text(25, 100 + n)}" for n in range(150)
    ]
    rows = list(
        enumerate(
            pages
            + [replace_random_words(page, 2, n) for n, page in enumerate(pages[:50])]
        )
    )
    original_stride = text_dedup._ForestState._stride
    stride_calls = []

    def spy_stride(state, frontier):
        stride_calls.append(len(state.small))
        return original_stride(state, frontier)

    monkeypatch.setattr(text_dedup._ForestState, "_stride", spy_stride)
    forest = ChosenPathForest(leaf_sets=8, tiled_lanes=2)
    components_df = text_components(table(spark, DOCS_SCHEMA, rows), 3, 0.85, forest)
    assert to_sorted_tuples(components_df) == brute_force_dedup(rows, 3, 85)
    assert forest.strides < len(stride_calls) <= forest.strides + forest.deep_strides


@pytest.mark.parametrize("broadcast_rows", [500_000, 0], ids=["broadcast", "shuffled"])
def test_dedup_keeps_one_unmodified_row_per_component(spark, settings, broadcast_rows):
    settings(BROADCAST_ROWS_SETTING, broadcast_rows)
    rows = make_corpus()
    docs_df = table(spark, DOCS_SCHEMA, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    deduped_rows = to_sorted_tuples(deduped_df.select("doc_id", "text"))
    canonical_ids = [
        doc_id
        for doc_id, *_, is_canonical in brute_force_dedup(list(set(rows)), 5, 80)
        if is_canonical
    ]
    assert [doc_id for doc_id, _ in deduped_rows] == [None, *canonical_ids] and set(
        deduped_rows
    ) <= set(rows)


def test_empty_input_returns_no_rows(spark):
    assert text_components(table(spark, DOCS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(("changes", "low", "high"), [(3, 0.997, 1), (30, 0, 0.01)])
def test_leaf_collision_rate_is_high_at_threshold_and_low_for_dissimilar_pairs(
    changes, low, high
):
    forest, num_pairs = ChosenPathForest(), 2000
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, 40 + changes), dtype="u8"
    )
    # Two 37-element sets that differ in three elements have a Jaccard similarity of 34 / 40.
    hashes = np.hstack([elements[:, :37], elements[:, changes : 37 + changes]]).ravel()
    signatures = shingles.minhash_signatures(
        hashes, np.arange(2 * num_pairs + 1) * 37, forest.tokens, 0
    )
    rows, roots = np.indices((2 * num_pairs, forest.trees(0.85, strides=1))).reshape(
        2, -1
    )
    rows, nodes = forest.descend(signatures, rows, roots.astype("u8"), 0.85)
    colliding_rows = rows[(rows % 2 == 0) & np.isin(nodes, nodes[rows % 2 == 1])]
    assert low <= len(set(colliding_rows)) / num_pairs <= high


def test_intersection_sizes_are_exact_when_chunked(monkeypatch):
    monkeypatch.setattr(shingles, "_CELLS_AT_ONCE", 100)
    texts = [replace_random_words(make_random_text(80, 0), n, n) for n in range(8)]
    hashes, offsets = shingles.build_shingle_sets(pa.array(texts), 3)
    intersections = shingles.intersection_sizes(hashes, offsets)
    shingle_sets = [shingle_set(t, 3) for t in texts]
    assert list(intersections.diagonal(1)) == [
        len(a & b) for a, b in pairwise(shingle_sets)
    ]
