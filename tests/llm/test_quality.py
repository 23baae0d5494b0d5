from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm import random_indexing
from riskpanel.llm.calibrated_network import fit_network, fit_temperature
from riskpanel.llm.quality import fit_quality_model
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    to_sorted_tuples,
    make_random_text,
    table,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join([words[0]] * len(words)),
)


def generate_labelled_docs(count):
    for doc_id in range(count):
        text = make_random_text(Random(doc_id).randint(20, 200), doc_id)
        is_good = doc_id % 4 > 0
        yield doc_id, (
            text if is_good else TEXT_CORRUPTIONS[doc_id % 3](text.split())
        ), int(is_good)


def test_classifies_held_out_docs_regardless_of_partitioning(spark):
    rows = list(generate_labelled_docs(900))
    doc_rows = [row[:2] for row in rows] + EDGE_CASE_DOCS
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (9001, 1),
        (9006, 0),
        (9006, 1),
        (9007, 1),
        (-1, 0),
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [row[::2] for row in rows[:600]] + edge_case_labels
    )
    runs = []
    for num_partitions in (2, 5):
        docs_df = table(spark, DOCS_SCHEMA, doc_rows, num_partitions)
        model = fit_quality_model(docs_df, labels_df, max_training_rows=400)
        runs.append(to_sorted_tuples(docs_df.select("doc_id", model.score())))
    first_scores, second_scores = ([score for _, score in run] for run in runs)
    assert first_scores == pytest.approx(second_scores) and len(first_scores) == len(
        doc_rows
    )
    assert all(0 <= score <= 1 for score in first_scores)
    score_by_id = dict(runs[0])
    assert [score_by_id[doc_id] for doc_id in (9001, 9002, 9003)] == [0, 0, 0]
    assert score_by_id[9004] > 0.5 and score_by_id[9008] > 0.5
    assert (
        np.mean(
            [(score_by_id[doc_id] >= 0.5) == label for doc_id, _, label in rows[600:]]
        )
        >= 0.99
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    index = random_indexing.RandomIndex()
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + ["we ran home"]
    vectors = index.learn_vectors(table(spark, DOCS_SCHEMA, enumerate(texts * 5)))
    cat, dog, ran = index.pool(vectors, pa.array(["cat", "dog", "ran"]))[
        :, : index.width
    ]
    assert cat @ dog > 0.6 > abs(cat @ ran)


def test_pooling_is_independent_of_chunk_size(monkeypatch):
    index = random_indexing.RandomIndex()
    texts = pa.array([make_random_text(500, 0), "", "one"])
    vectors = np.random.default_rng(0).normal(size=(index.slots, index.width))
    expected = index.pool(vectors, texts)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 7)
    np.testing.assert_allclose(index.pool(vectors, texts), expected, atol=1e-6)


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(24_000, 6))
    logits = 2 * features[:, 0] * features[:, 1]
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
    probabilities = fit_network(features[:4000], labels[:4000]).probabilities(
        features[4000:]
    )
    for bin_index in range(5):
        in_bin = (5 * probabilities).astype(int) == bin_index
        assert labels[4000:][in_bin].mean() == pytest.approx(
            probabilities[in_bin].mean(), abs=0.05
        )


def test_score_defaults_to_half_without_training_data(spark):
    model = fit_quality_model(
        table(spark, DOCS_SCHEMA, []), table(spark, LABELS_SCHEMA, [])
    )
    assert table(spark, DOCS_SCHEMA, []).select(model.score()).isEmpty()
    assert table(spark, DOCS_SCHEMA, [(1, "some words")]).select(
        model.score()
    ).first() == (0.5,)
