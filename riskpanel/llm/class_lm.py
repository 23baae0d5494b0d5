"""Score texts with a Brown class-based bigram model: P(class | previous class) * P(word | class).

Every training token is counted, and every sufficiently frequent word is assigned a class from its
own neighbour counts, regardless of vocabulary size. A core vocabulary of the most frequent words is
clustered first, with all other words grouped into suffix buckets. Each non-core word then gets one
step of the exchange algorithm, unless it is too rare to be assigned individually. Emission
probabilities always use per-word counts. The counts and classes of the most frequent words are
shipped to each task, which keeps hot keys out of the shuffle; the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    split,
)

from riskpanel.llm.batches import (
    to_list_array,
    flatten_list_array,
    segment_ids,
    iter_text_blocks,
    select_texts,
)
from riskpanel.llm.exchange import (
    BOUNDARY_UNIT,
    BigramLayout,
    find_best_classes,
    cluster_units,
)
from riskpanel.llm.sparse_counts import SHARD_SCHEMA, sum_shards, to_shard_batch
from riskpanel.llm.words import TokenizedTexts, split_words
from riskpanel.sources.workspace import materialize, scratch_folder

Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 12 << 20
_NUM_SUFFIX_BUCKETS = 1024
# Pseudocount for words not seen in training.
_UNSEEN_COUNT = 0.5
_WORDS_AT_ONCE = 64
_NEIGHBOUR_SCHEMA = "word string, class int, cells array<int>, counts array<int>"
_RARE_TOKENS_FIELD = "rare array<struct<word string, place int, before int, ending_class int, after int>>"
_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double,"
    f" {_RARE_TOKENS_FIELD}"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, by descending count. Each word is its own clustering unit."""

    words: pa.Array
    counts: np.ndarray

    @property
    def layout(self) -> BigramLayout:
        """The bigram layout, with units ordered as boundary, suffix buckets, then words."""
        return BigramLayout(1 + _NUM_SUFFIX_BUCKETS + len(self.words))

    def look_up(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's count and unit, defaulting to 0 and its suffix bucket."""
        ranks = (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        units = 1 + np.where(
            ranks < len(self.words),
            _NUM_SUFFIX_BUCKETS + ranks,
            words.endings(_NUM_SUFFIX_BUCKETS),
        )
        return np.append(self.counts, 0)[ranks], units


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. ``steps[a, b]`` is log10(P(b | a) / emission mass of class b).

    ``classes`` holds the class of each lexicon unit. ``rare_counts`` holds the ``count`` and
    ``class`` of every other ``word`` seen in training.
    """

    lexicon: Lexicon
    rare_counts: DataFrame
    classes: np.ndarray
    steps: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


def _concat_with_boundaries(units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the units of all texts, with a boundary before, between and after the texts."""
    return np.insert(units, offsets, BOUNDARY_UNIT)


def _count_words(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        yield pa.record_batch({"word": words.distinct, "count": counts})


def _count_bigrams(batches: Batches, lexicon: Lexicon) -> Batches:
    layout = lexicon.layout
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        sequence = _concat_with_boundaries(
            lexicon.look_up(words)[1][words.codes], words.bounds
        ).astype(np.int64)
        bigrams, counts = np.unique(
            sequence[:-1] * layout.units + sequence[1:], return_counts=True
        )
        cells = layout.cells(*np.divmod(bigrams, layout.units))
        order = np.argsort(cells)
        yield to_shard_batch(
            cells[order], np.tile(counts, 2)[order], layout.shard_cells
        )


def _count_neighbours(
    batches: Batches, core: Lexicon, classes: np.ndarray, count: int
) -> Batches:
    """Yield one row of sparse neighbour counts per block and non-core word.

    The cells count successor classes, predecessor classes, and how often the word follows itself.
    """
    width = 2 * count + 1
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        core_counts, units = core.look_up(words)
        # Shift word codes by one to reserve 0 for the boundary.
        code_to_class = classes[np.append(BOUNDARY_UNIT, units)].astype(np.int32)
        is_non_core = np.append(False, core_counts == 0)
        sequence = _concat_with_boundaries(words.codes + 1, words.bounds)
        positions = np.flatnonzero(is_non_core[sequence])
        prev_codes, codes, next_codes = (
            sequence[positions + shift].astype(np.int64) for shift in (-1, 0, 1)
        )
        successors = codes * width + np.where(
            next_codes == codes, 2 * count, code_to_class[next_codes]
        )
        predecessors = (codes * width + count + code_to_class[prev_codes])[
            prev_codes != codes
        ]
        keys, counts = np.unique(
            np.append(successors, predecessors), return_counts=True
        )
        non_core_codes = np.flatnonzero(is_non_core)
        offsets = np.append(np.searchsorted(keys, non_core_codes * width), len(keys))
        neighbours = {
            "word": words.distinct.take(non_core_codes - 1),
            "class": code_to_class[non_core_codes],
            "cells": to_list_array((keys % width).astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
        yield pa.record_batch(neighbours)


def _sum_neighbour_counts(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each ``word`` once with its ``class`` and summed counts. Input must be sorted by word."""
    pending_word, pending_sums = None, None
    for batch in filter(len, batches):
        word_ids = batch["word"].dictionary_encode().indices.to_numpy().astype(np.int64)
        unique_words = batch.select(["word", "class"]).filter(
            np.diff(word_ids, prepend=-1) > 0
        )
        (cells, offsets), (counts, _) = flatten_list_array(
            batch["cells"]
        ), flatten_list_array(batch["counts"])
        keys = word_ids[segment_ids(offsets)] * width + cells
        sums = np.bincount(keys, counts, len(unique_words) * width).reshape(-1, width)
        if (
            pending_word is not None
            and pending_word["word"][0] == unique_words["word"][0]
        ):
            sums[:1] += pending_sums
        elif pending_word is not None:
            yield pending_word, pending_sums
        yield unique_words[:-1], sums[:-1]
        pending_word = unique_words[-1:]
        pending_sums = sums[-1:]
    if pending_word is not None:
        yield pending_word, pending_sums


def _assign_word_classes(
    batches: Batches, table: np.ndarray, min_count: int
) -> Batches:
    num_classes = len(table)
    for unique_words, sums in _sum_neighbour_counts(batches, 2 * num_classes + 1):
        successors = sums[:, :num_classes]
        predecessors = sums[:, num_classes:-1]
        repeats = sums[:, -1]
        counts = (successors.sum(axis=1) + repeats).astype(np.int64)
        classes = unique_words["class"].to_numpy().copy()
        frequent_idx = np.flatnonzero(counts >= min_count)
        for start in range(0, len(frequent_idx), _WORDS_AT_ONCE):
            idx = frequent_idx[start : start + _WORDS_AT_ONCE]
            classes[idx] = find_best_classes(
                table, classes[idx], successors[idx], predecessors[idx], repeats[idx]
            )
        yield pa.record_batch(
            {"word": unique_words["word"], "count": counts, "class": classes}
        )


def _split_bigrams(
    words: TokenizedTexts, counts: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return the class sequence, a mask of bigrams with no rare word, and each text's rare tokens.

    A word is rare if it is not in the lexicon. Each rare token includes the classes of its previous
    and next tokens, or null where that neighbour is also rare.
    """
    sequence = _concat_with_boundaries(
        classes.astype(np.int32)[words.codes], words.bounds
    )
    is_rare_word = (counts == 0)[words.codes]
    is_rare = np.insert(is_rare_word, words.bounds, False)
    token_idx = np.flatnonzero(is_rare_word)
    positions = np.flatnonzero(is_rare)
    rare_tokens = {
        "word": words.distinct.take(words.codes[token_idx]),
        "place": positions.astype(np.int32),
        "before": pa.array(sequence[positions - 1], mask=is_rare[positions - 1]),
        "ending_class": sequence[positions],
        "after": pa.array(sequence[positions + 1], mask=is_rare[positions + 1]),
    }
    offsets = np.searchsorted(token_idx, words.bounds)
    rare_by_text = to_list_array(
        pa.record_batch(rare_tokens).to_struct_array(), offsets
    )
    return sequence, ~(is_rare[:-1] | is_rare[1:]), rare_by_text


def _join_rare_counts(df: DataFrame, rare_counts: DataFrame, count: int) -> DataFrame:
    """Return each rare token's ``row``, ``count`` and two flat indices into the class bigram table.

    A bigram of two rare tokens is counted once, as the second token's ``entering`` index; the first
    token's ``leaving`` index is null.
    """
    tokens = df.select("row", inline("rare")).join(rare_counts, "word", "left")
    tokens = tokens.withColumn("class", coalesce("class", "ending_class"))
    prev_class = coalesce(
        "before", lag("class").over(Window.partitionBy("row").orderBy("place"))
    )
    return tokens.select(
        "row",
        "count",
        (prev_class * count + col("class")).alias("entering"),
        (col("class") * count + col("after")).alias("leaving"),
    )


def _count_lexicon_bigrams(
    batches: Batches, lexicon: Lexicon, classes: np.ndarray, count: int
) -> Batches:
    """Yield each text's rare tokens, with in-lexicon class bigram counts on each block's first row."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        counts, units = lexicon.look_up(words)
        sequence, in_lexicon, rare_tokens = _split_bigrams(
            words, counts, classes[units]
        )
        bigram_counts = np.bincount(
            (sequence[:-1] * count + sequence[1:])[in_lexicon], minlength=count**2
        )
        offsets = np.append(0, np.full(len(block), len(bigram_counts)))
        yield pa.record_batch(
            {"pairs": to_list_array(bigram_counts, offsets), "rare": rare_tokens}
        )


def _build_class_bigram_table(
    texts: DataFrame,
    lexicon: Lexicon,
    classes: np.ndarray,
    rare_counts: DataFrame,
    count: int,
) -> np.ndarray:
    """Count class bigrams using the final class assignment of every word."""
    count_fn = partial(
        _count_lexicon_bigrams, lexicon=lexicon, classes=classes, count=count
    )
    with scratch_folder(texts.sparkSession, "class-table") as scratch:
        df = texts.mapInArrow(count_fn, f"pairs array<bigint>, {_RARE_TOKENS_FIELD}")
        df = scratch.store("rows", df.withColumn("row", monotonically_increasing_id()))
        lexicon_bigrams = df.selectExpr("posexplode(pairs) AS (cell, pairs)").filter(
            "pairs > 0"
        )
        rare_bigrams = _join_rare_counts(df, rare_counts, count).selectExpr(
            "explode(array(entering, leaving)) AS cell", "1L AS pairs"
        )
        partial_counts = lexicon_bigrams.union(rare_bigrams.filter("cell IS NOT NULL"))
        cells, bigram_counts = (
            partial_counts.groupBy("cell").sum("pairs").toArrow().columns
        )
    return np.bincount(cells.to_numpy(), bigram_counts.to_numpy(), count**2).reshape(
        count, count
    )


def _sort_frequent_words(words: DataFrame, min_count: int) -> pa.Table:
    frequent_words = words.filter(col("count") >= min_count).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])


def _build_lexicon(*word_tables: pa.Table) -> Lexicon:
    words = pa.concat_tables(table.select(["word", "count"]) for table in word_tables)
    return Lexicon(words["word"].combine_chunks(), words["count"].to_numpy())


def _find_count_threshold(
    histogram: list[tuple[int, int]], max_words: int, min_count: int
) -> int:
    """Return the lowest count threshold, at least ``min_count``, that keeps at most ``max_words``."""
    for count, num_words in sorted(histogram, reverse=True):
        max_words -= num_words
        if max_words < 0:
            return max(min_count, count + 1)
    return min_count


def _smooth_transitions(table: np.ndarray, unseen_mass: np.ndarray) -> np.ndarray:
    """Smooth transitions towards the class unigram distribution, with one pseudocount per class."""
    emission_mass = np.maximum(table.sum(axis=0) + unseen_mass, 1)
    prior = len(table) * emission_mass / emission_mass.sum()
    return np.log10(
        (table + prior)
        / (table.sum(axis=1, keepdims=True) + len(table))
        / emission_mass
    )


def fit_class_model(
    docs: DataFrame,
    word_classes: int = 64,
    sweeps: int = 3,
    clustered_words: int = 1 << 14,
    listed_words: int = 1 << 18,
    min_count: int = 5,
) -> ClassBigramModel:
    """Fit the model on each row's full ``text``, tokenized as lowercase words plus an end token.

    Every word seen at least ``min_count`` times is assigned a class from its own neighbour counts.
    Up to ``clustered_words`` words form the core vocabulary, which is clustered in ``sweeps``
    passes; each remaining word then gets one exchange step against the resulting classes. Up to
    ``listed_words`` words are held in memory; this limit does not affect scores. As in Good-Turing
    estimation, each class reserves emission mass for unseen words equal to its singleton count.
    """
    texts = select_texts(docs)
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # Safe to collect: there are at most about sqrt(2 * total tokens) distinct counts.
    histogram = word_counts.groupBy("count").agg(F.count("*")).collect()
    core_threshold = _find_count_threshold(histogram, clustered_words, min_count)
    lexicon_threshold = min(
        core_threshold, _find_count_threshold(histogram, listed_words, min_count)
    )
    core_words = _sort_frequent_words(word_counts, core_threshold)
    core = _build_lexicon(core_words)

    with scratch_folder(docs.sparkSession, "class-bigrams") as scratch:
        shards = texts.mapInArrow(partial(_count_bigrams, lexicon=core), SHARD_SCHEMA)
        bigrams = scratch.store("bigrams", sum_shards(shards, core.layout.shard_cells))
        classes, table = cluster_units(bigrams, core.layout, word_classes, sweeps)

    count_fn = partial(_count_neighbours, core=core, classes=classes, count=len(table))
    neighbours = texts.mapInArrow(count_fn, _NEIGHBOUR_SCHEMA)
    sorted_neighbours = neighbours.repartition("word").sortWithinPartitions("word")
    assign_fn = partial(_assign_word_classes, table=table, min_count=min_count)
    non_core_words = materialize(
        sorted_neighbours.mapInArrow(assign_fn, "word string, count bigint, class int")
    )
    extra_words = _sort_frequent_words(non_core_words, lexicon_threshold)
    lexicon = _build_lexicon(core_words, extra_words)
    classes = np.append(classes, extra_words["class"].to_numpy())
    rare_counts = non_core_words.filter(col("count") < lexicon_threshold)
    assigned_rare_counts = rare_counts.filter(col("count") >= min_count)
    table = _build_class_bigram_table(
        texts, lexicon, classes, assigned_rare_counts, len(table)
    )

    unseen_mass = np.bincount(
        classes[1 : 1 + _NUM_SUFFIX_BUCKETS], minlength=len(table)
    )
    unseen_mass += np.bincount(
        classes[1 + _NUM_SUFFIX_BUCKETS :][lexicon.counts == 1], minlength=len(table)
    )
    for class_id, num_words in (
        rare_counts.filter("count = 1").groupBy("class").agg(F.count("*")).collect()
    ):
        unseen_mass[class_id] += num_words
    num_texts = round(table[:, 0].sum())
    return ClassBigramModel(
        lexicon=lexicon,
        rare_counts=rare_counts,
        classes=classes,
        steps=_smooth_transitions(table, unseen_mass),
        texts=num_texts,
        tokens=num_texts + sum(count * num_words for count, num_words in histogram),
        distinct_tokens=min(num_texts, 1)
        + sum(num_words for _, num_words in histogram),
    )


def _score_lexicon_words(
    batches: Batches,
    lexicon: Lexicon,
    classes: np.ndarray,
    steps: np.ndarray,
    ends: int,
) -> Batches:
    """Yield partial scores, deferring the counts and transitions of rare words to a later join."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words, num_texts = split_words(block["text"]), len(block)
        counts, units = lexicon.look_up(words)
        text_ids = segment_ids(words.bounds)
        num_known, base_score, emission_score = (
            np.bincount(text_ids, word_values[words.codes], num_texts)
            for word_values in (
                counts > 0,
                np.log10(counts + 1),
                np.log10(np.maximum(counts, 1)),
            )
        )
        sequence, in_lexicon, rare_tokens = _split_bigrams(
            words, counts, classes[units]
        )
        token_offsets = words.bounds + np.arange(num_texts + 1)
        transition_score = np.add.reduceat(
            steps[sequence[:-1], sequence[1:]] * in_lexicon, token_offsets[:-1]
        )
        partial_scores = {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "n_known": num_known.astype(np.int64) + min(ends, 1),
            "base_score": base_score + math.log10(ends + 1),
            "score": transition_score + emission_score + math.log10(max(ends, 1)),
            "rare": rare_tokens,
        }
        yield pa.record_batch(partial_scores)


def score_documents(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Return the log10 probability (``score``) and ``perplexity`` of each row's full text.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training.
    ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing.

    A null or empty text is scored as just the end token. Rows are scored independently, including
    those with null or duplicate IDs. Other columns are ignored. Empty input produces an empty
    result, and a model trained on empty input still produces finite scores.
    """
    score_fn = partial(
        _score_lexicon_words,
        lexicon=model.lexicon,
        classes=model.classes,
        steps=model.steps,
        ends=model.texts,
    )
    texts = select_texts(docs, docs["doc_id"].cast("bigint"))
    # Serialize the table as a single string so it takes one JVM call instead of one per cell.
    transitions_csv = ",".join(map(repr, model.steps.ravel().tolist()))
    transitions = split(lit(transitions_csv), ",").cast("array<double>")
    with scratch_folder(docs.sparkSession, "class-scores") as scratch:
        partial_scores = texts.mapInArrow(score_fn, _PARTIAL_SCORE_SCHEMA)
        partial_scores = scratch.store(
            "rows", partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_tokens = _join_rare_counts(
            partial_scores, model.rare_counts, len(model.steps)
        )
        entering_score, leaving_score = (
            get(transitions, name) for name in ("entering", "leaving")
        )
        rare_tokens = rare_tokens.withColumn(
            "transition", entering_score + coalesce(leaving_score, lit(0.0))
        )
        rare_scores = rare_tokens.groupBy("row").agg(
            expr("count(count) AS rare_known"),
            expr("sum(log10(count + 1)) AS rare_base"),
            expr(
                f"sum(transition + log10(coalesce(count, {_UNSEEN_COUNT}D))) AS rare_score"
            ),
        )
        log_normalizer = math.log10(model.tokens + model.distinct_tokens + 1)
        scores = partial_scores.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(rare_known, 0) AS n_known",
            f"base_score + coalesce(rare_base, 0) - n_tokens * {log_normalizer!r}D AS base_score",
            "score + coalesce(rare_score, 0) AS score",
        )
        return materialize(
            scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
        )
