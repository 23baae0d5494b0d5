"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskpanel.llm import crf, pii
from riskpanel.llm.lstm import BiLstm
from riskpanel.llm.pii_examples import generate_fake_value
from riskpanel.llm.pii_patterns import PII_KINDS, pattern_spans
from riskpanel.llm.tagger import Span, whole_words
from tests.builders import make_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    to_sorted_tuples,
    make_random_text,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é1",
    "b.c",
    "255.",
    "256",
    "0.",
    "4111111111111111",
    "555 0100",
    "٣",
]


def passes_validation(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    is_valid_by_kind = {
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }
    return is_valid_by_kind.get(kind, True)


def path_score(emissions, transitions, path):
    return (
        emissions[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *((doc_id, make_random_text(30, doc_id)) for doc_id in range(500)),
    ]
    return pii.fit_on_corpus(table(spark, DOCS_SCHEMA, rows))


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if passes_validation(kind, match[0])
    ]


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 9000}1.2.3.4 a@b.c_d@e.f"
    assert [kind for kind, *_ in pattern_spans(text)] == ["email", "email", "ip"]


def test_gradients_match_finite_differences_of_exact_likelihood():
    rng = np.random.default_rng(0)
    weights = [3 * param.astype(float) for param in BiLstm.initial(5, 3, 4, 3, seed=0)]
    weights[1][:, :, 3] /= 3
    weights.append(rng.normal(size=(3, 3)))
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss(*params):
        total = 0
        for emissions, path in zip(
            BiLstm(*params[:3]).run(symbols)[0].transpose(2, 0, 1), tags.T
        ):
            all_path_scores = [
                path_score(emissions, params[3], list(p))
                for p in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(all_path_scores) - path_score(
                emissions, params[3], path
            )
        return total

    network, trace = BiLstm(*weights[:3]), []
    emissions, inputs = network.run(symbols, trace)
    emission_grad, transition_grad = crf.crf_loss_gradients(emissions, weights[3], tags)
    gradients = [
        *network.gradients(symbols, inputs, trace, emission_grad),
        transition_grad,
    ]
    for i, gradient in enumerate(gradients):
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(*weights[:i], weights[i] + d, *weights[i + 1 :])
            for d in (perturbation, -perturbation)
        )
        assert (gradient * perturbation).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_on_candidate_positions_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(7, 3)) * 3 + [3, 0, 0]
    transitions = rng.normal(size=(3, 3))
    positions = crf.find_candidate_positions(
        crf.max_inside_gains(emissions[:, :, None], transitions)[:, 0], transitions
    )
    run_offsets = np.append(
        np.flatnonzero(np.diff(positions, prepend=-2) > 1), len(positions)
    )
    decoded_tags = np.zeros(9, int)
    decoded_tags[positions + 1] = crf.viterbi_decode(
        emissions[positions], run_offsets, transitions
    )
    padded_emissions = np.pad(emissions, [(1, 1), (0, 0)])
    paths = product([0], *[range(3)] * 7, [0])
    assert tuple(decoded_tags) == max(
        paths, key=lambda path: path_score(padded_emissions, transitions, list(path))
    )


@pytest.mark.parametrize("kind", PII_KINDS)
def test_detects_full_spans_of_unseen_values_across_window_boundaries(tagger, kind):
    rng, text, expected_spans = Random(99), "", set()
    for i in range(200):
        text += f" {make_random_text(rng.randint(5, 40), 1000 + i)} "
        expected_spans.add(
            (len(text), len(text := text + generate_fake_value(kind, rng)))
        )
    for tagger_variant in (tagger, replace(tagger, core=16, margin=40)):
        (spans,) = tagger_variant.find([text])
        assert len(expected_spans & {span[1:] for span in spans}) >= 0.85 * max(
            len(expected_spans), len(spans)
        )


def test_window_margin_covers_longest_training_value(tagger):
    rng = Random(0)
    assert tagger.margin >= max(
        len(generate_fake_value(kind, rng)) for kind in PII_KINDS for _ in range(5000)
    )


def edge_case_params():
    rng = Random(5)
    xfail_long_context = pytest.mark.xfail(
        reason="state from beyond the margin tips a close decision"
    )
    values = [
        "kilomuna_perisotu (at) badekilo (dot) info",
        "2001:0db8:85a3:08d3:1319:8a2e:0370:7344",
        *(generate_fake_value(kind, rng) for kind in PII_KINDS for _ in range(25)),
    ]
    return [
        pytest.param(v, marks=xfail_long_context) if v == "xqenyr @ mxcvn.io" else v
        for v in values
    ]


@pytest.mark.parametrize("value", edge_case_params())
def test_spans_are_consistent_at_every_offset_across_window_boundary(tagger, value):
    prefix = make_random_text(200, 1)
    suffix = make_random_text(60, 2)
    offsets = [tagger.core // 2, *range(tagger.core - len(value) - 2, tagger.core + 3)]
    spans_per_text = tagger.find(
        [f"{prefix[1 - offset :]} {value} {suffix}" for offset in offsets]
    )
    mid_window_spans, *boundary_spans = (
        [(kind, start - offset, end - offset) for kind, start, end in spans]
        for offset, spans in zip(offsets, spans_per_text)
    )
    assert mid_window_spans and all(
        spans == mid_window_spans for spans in boundary_spans
    )


def test_spans_expand_to_word_boundaries_and_merge_within_a_word():
    partial_spans = [Span("email", 1, 13), Span("ip", 13, 14), Span("phone", 17, 20)]
    expected = [Span("email", 0, 15), Span("phone", 17, 20)]
    assert whole_words("ann[at]host.org 电555话", partial_spans) == expected


def test_tagger_detects_alternate_formats_and_leaves_clean_text_unchanged(
    spark, tagger
):
    clean_text = "ba 2024-01-02 10:30 de 4111111111111112 ki 300.1.2.3 lo 1 234 567 890 mu v1.2.3"
    rows = [
        (
            1,
            "vé 10.0.0.1 ba ann@host.example de +1 (202) 555-0100 ki 4111 1111 1111 1111",
        ),
        (2, "zöba kilo (202) 555-0143 muna peri ann[at]host[dot]org sotu"),
        (3, clean_text),
        *EDGE_CASE_DOCS,
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows)
    spans_df = docs_df.select(
        "doc_id", pii.detect_pii_spans(tagger).alias("found")
    ).filter("size(found) > 0")
    assert dict(spans_df.collect()) == {
        1: [
            ("email", 15, 31, False),
            ("ip", 3, 11, False),
            ("card", 56, 75, False),
            ("phone", 35, 52, False),
        ],
        2: [("email", 35, 54, True), ("phone", 10, 24, True)],
    }
    redacted_rows = [
        (1, "vé [IP] ba [EMAIL] de [PHONE] ki [CARD]"),
        (2, "zöba kilo [PHONE] muna peri [EMAIL] sotu"),
    ]
    assert to_sorted_tuples(
        docs_df.select("doc_id", pii.redact_pii(tagger))
    ) == to_sorted_tuples(redacted_rows + rows[2:])


def test_tagger_learns_from_labeled_spans(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    rows = [
        (
            f"{make_random_text(3, n)[:4]} #{n:05}# {make_random_text(3, -n)} {n}",
            [("card", 5, 12)],
        )
        for n in range(300)
    ]
    custom_tagger = pii.fit_on_spans(
        make_df(spark, schema, [*rows, (None, []), ("unlabelled", None)])
    )
    assert custom_tagger.find(["", "kilo 12345 #54321# ba"]) == [
        [],
        [Span("card", 11, 18)],
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert docs_df.select(
        pii.detect_pii_spans(pii.fit_on_corpus(docs_df, max_training_rows=50))
    ).isEmpty()
