"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A character-level tagger also scans every text for other
formats, such as ``name [at] host [dot] org``, national phone numbers and IPv6 addresses. No
shuffle is required, and the tagger has about 2,600 parameters.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, make_valid_utf8

from riskpanel.llm.batches import iter_text_slices, select_texts, clean_text
from riskpanel.llm.pii_examples import generate_labelled_examples
from riskpanel.llm.pii_patterns import PII_KINDS, infer_pii_kind, pattern_spans
from riskpanel.llm.sampling import bounded_sample
from riskpanel.llm.tagger import Span, SpanTagger, train_tagger

_SLICE_BYTES = 1 << 19
_EXCERPT_CHARS = 32
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "learned": pa.bool_(),
}


def fit_on_spans(labelled: DataFrame, max_training_rows: int = 20_000) -> SpanTagger:
    """Train a tagger on a bounded sample of rows with ``text`` and ``spans`` (kind, start, end)."""
    rows = labelled.select(clean_text(), "spans").filter(isnotnull("spans"))
    sample = bounded_sample(rows, max_training_rows, "text", "spans").collect()
    examples = [
        (text, [Span(s.kind, s.start, s.end) for s in spans]) for text, spans in sample
    ]
    return train_tagger(examples, PII_KINDS)


def fit_on_corpus(docs: DataFrame, max_training_rows: int = 10_000) -> SpanTagger:
    """Train a tagger on a bounded sample of automatically labelled corpus excerpts."""
    max_start = f"greatest(length(text) - {_EXCERPT_CHARS}, 1)"
    excerpt = f"substring(text, 1 + pmod(hash(doc_id), {max_start}), {_EXCERPT_CHARS}) AS text"
    excerpts = select_texts(docs, "doc_id").selectExpr("doc_id", excerpt)
    sample = bounded_sample(excerpts, max_training_rows, "doc_id").collect()
    return train_tagger(
        generate_labelled_examples(sorted(r.text for r in sample), max_training_rows),
        PII_KINDS,
    )


def _filter_tagged_spans(
    text: str, regex_spans: list[Span], tagged_spans: list[Span]
) -> list[Span]:
    """Keep tagger spans that overlap no regex match, split no word and validate as a PII kind."""
    intervals = sorted((start, end) for _, start, end in regex_spans)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    return [
        Span(kind, start, end)
        for _, start, end in tagged_spans
        if running_max_end[bisect_left(intervals, (end,))] <= start
        and not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        and (kind := infer_pii_kind(text[start:end]))
    ]


def _scan_texts(
    texts: pa.Array, tagger: SpanTagger
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        batch = text_slice.to_pylist()
        for text, tagged_spans in zip(batch, tagger.find(batch)):
            regex_spans = pattern_spans(text)
            yield text, regex_spans, _filter_tagged_spans(
                text, regex_spans, tagged_spans
            )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii_spans(tagger: SpanTagger, column: str = "text") -> Column:
    """Return each text's PII spans as structs of ``kind``, ``start``, ``end`` and ``learned``.

    Spans are sorted by kind and start, and offsets are in code points. All regex matches are kept,
    even where two kinds overlap; ``learned`` flags the spans added by the tagger. A null or empty
    text has no spans. The result depends only on the text, so duplicate rows get identical spans
    and other columns are ignored.
    """

    @arrow_udf("array<struct<kind string, start int, end int, learned boolean>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = (
            sorted(
                [(*span, False) for span in matched]
                + [(*span, True) for span in learned],
                key=lambda span: (PII_KINDS.index(span[0]), span[1]),
            )
            for _, matched, learned in _scan_texts(texts, tagger)
        )
        return pa.array(spans_per_text, pa.list_(pa.struct(_SPAN_FIELDS)))

    return find_spans(clean_text(column))


def redact_pii(tagger: SpanTagger, column: str = "text") -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    A null text stays null, and a text without spans is unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanned = _scan_texts(texts.fill_null(""), tagger)
        masked = [
            _mask_spans(text, matched + learned).encode()
            for text, matched, learned in scanned
        ]
        return pa.array(masked, pa.string(), mask=texts.is_null())

    return redact(make_valid_utf8(col(column).cast("string")))
