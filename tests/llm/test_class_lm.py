import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskpanel.llm import class_lm, exchange
from riskpanel.llm.words import split_words
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, to_sorted_tuples, table

END_TOKEN = b""
WORD_CLASSES = [
    [f"{pos_tag}{index}" for index in range(30)] for pos_tag in ("det", "noun", "verb")
]


def make_sentences(count, seed, word_classes=WORD_CLASSES):
    rng = Random(seed)
    return " ".join(rng.choice(words) for _ in range(count) for words in word_classes)


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def get_word_classes(model, texts):
    words = split_words(pa.array([text or "" for text in texts]))
    distinct_words = words.distinct.cast(pa.binary()).to_pylist()
    lexicon_classes = dict(
        zip(distinct_words, model.classes[model.lexicon.look_up(words)[1]])
    )
    rare_word_classes = {
        row.word.encode(): row["class"] for row in model.rare_counts.collect()
    }
    return {END_TOKEN: 0, **lexicon_classes, **rare_word_classes}


def test_insertion_gains_match_log_likelihood_differences():
    rng = np.random.default_rng(0)
    bigram_counts = Counter(pairwise([0, *rng.integers(12, size=600), 0]))
    classes = np.arange(12) % 4

    def count_class_bigrams(target_class):
        counts = np.zeros((5, 5))
        assignments = np.where(np.arange(12) == 7, target_class, classes)
        for (first, second), count in bigram_counts.items():
            counts[assignments[first], assignments[second]] += count
        return counts

    isolated_counts = count_class_bigrams(4)
    class_totals = isolated_counts.sum(axis=1)[:4]
    gains = exchange.insertion_gains(
        isolated_counts[:4, :4],
        class_totals,
        isolated_counts[4, :4],
        isolated_counts[:4, 4],
        isolated_counts[4, 4],
    )
    log_likelihoods = [
        exchange.log_likelihood(count_class_bigrams(target_class))
        for target_class in range(4)
    ]
    np.testing.assert_allclose(np.diff(gains), np.diff(log_likelihoods))


def test_exchange_recovers_true_classes_and_scores_training_word_order_higher(spark):
    docs_df = table(
        spark, DOCS_SCHEMA, [(n, make_sentences(20, n)) for n in range(200)]
    )
    model = class_lm.fit_class_model(docs_df, word_classes=6)
    unit_ids_by_class = [
        model.lexicon.look_up(split_words(pa.array([" ".join(words)])))[1]
        for words in WORD_CLASSES
    ]
    learned_classes = [set(model.classes[unit_ids]) for unit_ids in unit_ids_by_class]
    assert sum(map(len, learned_classes)) == len(set.union(*learned_classes))

    holdout_df = table(
        spark,
        DOCS_SCHEMA,
        [(1, make_sentences(50, -1)), (2, make_sentences(50, -1, WORD_CLASSES[::-1]))],
    )
    fluent_doc, reversed_doc = (
        class_lm.score_documents(holdout_df, model).orderBy("doc_id").collect()
    )
    assert fluent_doc.perplexity == pytest.approx(30, rel=0.1)
    assert reversed_doc.score < fluent_doc.base_score < fluent_doc.score


def test_distinguishes_rare_words_with_same_suffix(spark):
    rare_words = [[f"{word}-ly" for word in words] for words in WORD_CLASSES]
    texts = [make_sentences(20, n) for n in range(200)]
    for i in range(3):
        texts.append(
            make_sentences(
                500, i, [*WORD_CLASSES[:i], rare_words[i], *WORD_CLASSES[i + 1 :]]
            )
        )
    docs_df = table(spark, DOCS_SCHEMA, list(enumerate(texts)))
    rows = [
        (1, make_sentences(50, -1, rare_words)),
        (2, make_sentences(50, -1, rare_words[::-1])),
    ]
    scores = []
    for lexicon_size in (90, 1000):
        model = class_lm.fit_class_model(
            docs_df, 6, clustered_words=90, listed_words=lexicon_size
        )
        scores_df = class_lm.score_documents(table(spark, DOCS_SCHEMA, rows), model)
        fluent_doc, reversed_doc = scores_df.orderBy("doc_id").collect()
        assert reversed_doc.score + 100 < fluent_doc.base_score < fluent_doc.score
        scores.append([fluent_doc.score, reversed_doc.score])
    assert scores[0] == pytest.approx(scores[1], rel=1e-12)


def test_assigns_rare_words_to_maximum_likelihood_class(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        *(make_sentences(6, n) for n in range(40)),
        "ha ha ha det1 ha ha",
        "",
        "once",
    ]
    options = {
        "word_classes": 5,
        "sweeps": 1,
        "clustered_words": 20,
        "listed_words": 20,
    }
    model = class_lm.fit_class_model(
        table(spark, DOCS_SCHEMA, list(enumerate(texts))), **options
    )
    initial_classes = get_word_classes(
        replace(model, rare_counts=model.rare_counts.limit(0)), texts
    )
    token_counts = Counter(token for text in texts for token in tokenize_text(text))
    bigram_counts = Counter(
        bigram
        for text in texts
        for bigram in pairwise([END_TOKEN, *tokenize_text(text)])
    )

    def score_assignment(word, target_class):
        assignments = {**initial_classes, word: target_class}
        class_bigram_counts = np.zeros((6, 6))
        for (first, second), count in bigram_counts.items():
            class_bigram_counts[assignments[first], assignments[second]] += count
        return exchange.log_likelihood(class_bigram_counts) + exchange._MIN_GAIN * (
            target_class == initial_classes[word]
        )

    rare_words = [
        (word.encode(), count, class_id)
        for word, count, class_id in model.rare_counts.collect()
    ]
    assert len(rare_words) + len(model.lexicon.words) == len(token_counts) - 1
    assert any(class_id != initial_classes[word] for word, _, class_id in rare_words)
    for word, count, class_id in rare_words:
        candidate_classes = range(1, 6) if count >= 5 else [initial_classes[word]]
        assert count == token_counts[word] and class_id in candidate_classes
        best_score = max(
            score_assignment(word, target_class) for target_class in candidate_classes
        )
        assert score_assignment(word, class_id) == pytest.approx(best_score, rel=1e-12)


def test_scores_match_per_token_reference_implementation(spark):
    train_docs = [*EDGE_CASE_DOCS, *((n, make_sentences(3, n)) for n in range(100))]
    eval_docs = [*train_docs, (500, "det1 never-seen NOUN2 </s>")]
    options = {
        "word_classes": 5,
        "sweeps": 1,
        "clustered_words": 40,
        "listed_words": 200,
    }
    model = class_lm.fit_class_model(table(spark, DOCS_SCHEMA, train_docs), **options)
    assert not model.rare_counts.isEmpty()

    token_counts = Counter(
        token for _, text in train_docs for token in tokenize_text(text)
    )
    class_by_word = get_word_classes(model, [text for _, text in eval_docs])
    class_bigram_counts = np.zeros((6, 6))
    class_mass = np.bincount(model.classes[1:1025], minlength=6)
    for _, text in train_docs:
        for first, second in pairwise([END_TOKEN, *tokenize_text(text)]):
            class_bigram_counts[class_by_word[first], class_by_word[second]] += 1
            class_mass[class_by_word[second]] += 1 + (token_counts[second] == 1)
    transitions = (class_bigram_counts + 6 * class_mass / class_mass.sum()) / (
        class_bigram_counts.sum(axis=1, keepdims=True) + 6
    )
    np.testing.assert_allclose(transitions.sum(axis=1), 1)

    def compute_expected_row(doc_id, text):
        tokens = tokenize_text(text)
        smoothed_total = token_counts.total() + len(token_counts) + 1
        base_score = sum(
            math.log10((token_counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = sum(
            math.log10(transitions[class_by_word[a], class_by_word[b]])
            + math.log10((token_counts[b] or 0.5) / class_mass[class_by_word[b]])
            for a, b in pairwise([END_TOKEN, *tokens])
        )
        return (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            base_score,
            score,
        )

    assert model.tokens == token_counts.total()
    actual = to_sorted_tuples(
        class_lm.score_documents(table(spark, DOCS_SCHEMA, eval_docs), model)
    )
    for row, expected in zip(
        actual,
        to_sorted_tuples(compute_expected_row(*doc) for doc in eval_docs),
        strict=True,
    ):
        assert row[:3] == expected[:3] and row[3:5] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    model = class_lm.fit_class_model(table(spark, DOCS_SCHEMA, []), sweeps=1)
    assert class_lm.score_documents(table(spark, DOCS_SCHEMA, []), model).isEmpty()
    (row,) = class_lm.score_documents(
        table(spark, DOCS_SCHEMA, [(1, "a b")]), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0) and -20 < row.score < 0
