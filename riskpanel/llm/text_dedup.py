"""Near-duplicate document detection using a chosen-path similarity join on word shingles.

One pass computes a shingle set fingerprint and a MinHash signature for each text, and identical
sets are deduplicated. The trees branch on signatures only, and singleton nodes are pruned. Full
shingle sets are recomputed only for documents that end up sharing a node, where all pairs are
compared within a task. An oversized node is split until it is cheap to compare in tiles. No further
splitting is needed if the node consists mostly of near-duplicates of a single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    collect_list,
    concat_ws,
    crc32,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from riskpanel.checks import require
from riskpanel.functions.frames import union_all
from riskpanel.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    get_string_buffers,
    segment_ids,
    iter_text_blocks,
    select_texts,
    clean_text,
)
from riskpanel.llm.chosen_path import ChosenPathForest
from riskpanel.llm.components import label_components
from riskpanel.llm.shingles import (
    intersection_sizes,
    minhash_signatures,
    build_shingle_sets,
)
from riskpanel.llm.tiles import (
    add_leaders,
    compare_tiles,
    find_cores,
    count_lanes,
    merge_buckets,
    flag_oversized_buckets,
    build_split_tiles,
    build_single_tiles,
)
from riskpanel.sources.folder import Folder
from riskpanel.sources.workspace import broadcast_if_small, materialize, scratch_folder

Batches = Iterator[pa.RecordBatch]

_BLOCK_BYTES = 4 << 20
_SKETCH_SCHEMA = (
    "doc_id bigint, row_key binary, n_shingles bigint, set_key binary, signature binary"
)


def _row_key() -> Column:
    """Hash the id and text into a row key, so null and duplicate ids need no special handling."""
    text = clean_text()
    composite_key = concat_ws(
        ":", xxhash64(text), crc32(text), F.col("doc_id").cast("string")
    )
    return unhex(md5(composite_key))


def _sketch_documents(
    batches: Batches, words: int, forest: ChosenPathForest
) -> Batches:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        hashes, offsets = build_shingle_sets(block["text"], words)
        set_keys = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]
        signatures = minhash_signatures(hashes, offsets, forest.tokens, forest.seed)
        sketches = {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "n_shingles": np.diff(offsets),
            "set_key": pa.array(set_keys, pa.binary()),
            "signature": to_binary_array(
                signatures.ravel(), np.arange(len(offsets)) * forest.tokens
            ),
        }
        yield pa.record_batch(sketches)


def _expand_nodes(
    batches: Batches, forest: ChosenPathForest, threshold: float
) -> Batches:
    for batch in batches:
        signatures = (
            get_string_buffers(batch["signature"])[0]
            .view("<u2")
            .reshape(-1, forest.tokens)
        )
        nodes, offsets = flatten_list_array(batch["nodes"])
        set_indices, nodes = forest.descend(
            signatures, segment_ids(offsets), nodes.view("u8"), threshold
        )
        paths = batch.select(["member", "load"]).take(set_indices)
        yield paths.append_column("bucket", pa.array(nodes.view(np.int64)))


def _compute_shingle_sets(batches: Batches, words: int) -> Batches:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        hashes, offsets = build_shingle_sets(block["text"], words)
        shingle_sets = to_list_array(hashes.view(np.int64), offsets)
        yield pa.record_batch({"member": block["member"], "value": shingle_sets})


def _meets_jaccard_threshold(overlap, left_size, right_size, threshold: Fraction):
    """Check the Jaccard threshold in integer arithmetic, on NumPy arrays or Spark columns."""
    return threshold.denominator * overlap >= threshold.numerator * (
        left_size + right_size - overlap
    )


def _tile_link_matrix(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    hashes, offsets = flatten_list_array(tile["value"])
    sizes = np.diff(offsets).astype(np.int64)
    return _meets_jaccard_threshold(
        intersection_sizes(hashes, offsets), sizes[:, None], sizes, threshold
    )


def _is_similar(left: Column, right: Column, threshold: Fraction) -> Column:
    sets = (array_intersect(left, right), left, right)
    return _meets_jaccard_threshold(
        *(array_size(col).cast("bigint") for col in sets), threshold
    )


class _ForestState:
    """The trees as far as they have grown: the members of their small and crowded nodes."""

    def __init__(
        self,
        sets: DataFrame,
        forest: ChosenPathForest,
        threshold: float,
        scratch: Folder,
    ):
        self.forest = forest
        self.threshold = threshold
        self.scratch = scratch
        min_load = forest.leaf_shingles // forest.leaf_sets
        max_load = forest.leaf_shingles // 4
        load = least(greatest("n_shingles", lit(min_load)), lit(max_load))
        self._signed = sets.select("member", load.alias("load"), "signature")
        self.small: list[DataFrame] = []
        roots = expr(f"sequence(1L, {forest.trees(threshold, forest.strides)}L)")
        oversized = self._stride(self._signed.withColumn("nodes", roots))
        while len(self.small) < forest.strides:
            oversized = self._stride(self._frontier(oversized))
        self.crowded = self._merged(oversized)

    def _merged(self, oversized: DataFrame) -> DataFrame:
        """Merge overlapping nodes to avoid comparing a large group again in dozens of them."""
        with_leaders = self.scratch.store(
            f"led-{len(self.small)}", add_leaders(oversized)
        )
        return self.scratch.store(
            f"merged-{len(self.small)}", merge_buckets(with_leaders)
        )

    def _frontier(self, members: DataFrame, num_subtrees: int = 1) -> DataFrame:
        roots = array(*(xxhash64("bucket", lit(tree)) for tree in range(num_subtrees)))
        nodes = members.groupBy("member").agg(
            flatten(collect_list(roots)).alias("nodes")
        )
        return self._signed.join(nodes, "member")

    def _stride(self, frontier: DataFrame) -> DataFrame:
        """Descend one stride, record the small nodes and return the members of oversized ones."""
        expand = partial(_expand_nodes, forest=self.forest, threshold=self.threshold)
        paths = frontier.mapInArrow(expand, "member bigint, load bigint, bucket bigint")
        flagged = flag_oversized_buckets(paths, self.forest.leaf_shingles)
        flagged = self.scratch.store(f"nodes-{len(self.small)}", flagged)
        self.small.append(flagged.filter("NOT is_crowded"))
        return flagged.filter("is_crowded")

    def deepen(self, cores: DataFrame) -> None:
        """Branch on from the crowded nodes that would need too many tiles."""
        forest, finalized = self.forest, []
        num_subtrees = forest.trees(self.threshold, forest.deep_strides)
        for _ in range(forest.deep_strides):
            lane_counts = count_lanes(self.crowded, cores, forest.leaf_shingles)
            to_split = lane_counts.filter(
                F.col("open_lanes") > forest.tiled_lanes
            ).select("bucket")
            if not to_split.count():
                break
            to_split = self.scratch.store(f"costly-{len(self.small)}", to_split)
            finalized.append(self.crowded.join(to_split, "bucket", "anti"))
            frontier = self._frontier(
                self.crowded.join(to_split, "bucket", "semi"), num_subtrees
            )
            self.crowded, num_subtrees = self._stride(frontier), 1
        if finalized:
            dfs = (df.drop("leader", "is_crowded") for df in (self.crowded, *finalized))
            self.crowded = self._merged(union_all(dfs))

    def leaves(self) -> DataFrame:
        """Return the small nodes, deduplicated because the same members often share many nodes."""
        members = sort_array(collect_list("member")).alias("members")
        nodes = union_all(self.small).groupBy("bucket").agg(members)
        distinct_nodes = nodes.groupBy("members").agg(F.min("bucket").alias("bucket"))
        return distinct_nodes.select("bucket", explode("members").alias("member"))


def _label_duplicate_groups(
    docs: DataFrame,
    words: int,
    threshold: float,
    forest: ChosenPathForest,
    scratch: Folder,
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles`` and its group's ``first`` row."""
    require(
        words > 0 and 0.1 <= threshold <= 1,
        "shingle_words or threshold is out of range",
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(
        docs, docs["doc_id"].cast("bigint"), _row_key().alias("row_key")
    )
    sketch = partial(_sketch_documents, words=words, forest=forest)
    sketches = scratch.store("rows", texts.mapInArrow(sketch, _SKETCH_SCHEMA))

    row_id = struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    non_empty = sketches.filter("n_shingles > 0")
    by_set = non_empty.groupBy("set_key", "n_shingles", "signature")
    sets = by_set.agg(F.min(row_id).alias("first_id"))
    sets = scratch.store(
        "sets", sets.withColumn("member", monotonically_increasing_id())
    )
    state = _ForestState(sets, forest, threshold, scratch)

    candidates = union_all(
        nodes.select("member") for nodes in (*state.small, state.crowded)
    ).distinct()
    candidate_keys = scratch.store(
        "wanted", sets.join(candidates, "member").select("first_id.*", "member")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys.select("row_key", "member")), "row_key"
    )
    values = candidate_texts.select("member", "text").dropDuplicates(["member"])
    values = values.mapInArrow(
        partial(_compute_shingle_sets, words=words), "member long, value array<long>"
    )
    values = scratch.store("values", values).withColumn("weight", lit(1))

    is_similar = partial(_is_similar, threshold=exact_threshold)
    cores = find_cores(state.crowded, values, is_similar, forest.leaf_shingles, scratch)
    state.deepen(cores)
    tiles = build_split_tiles(state.crowded, cores, forest.leaf_shingles)
    tiles = tiles.union(build_single_tiles(state.leaves()))
    edges = compare_tiles(
        tiles, values, cores, partial(_tile_link_matrix, threshold=exact_threshold)
    )
    edges = edges.select("member", "root").union(cores)

    components = label_components(
        sets.select("member", "first_id", "set_key"), edges, scratch
    )
    row_cols = ("doc_id", "row_key", "n_shingles")
    labeled = non_empty.join(components, "set_key").select(
        *row_cols, F.col("component_id").alias("first")
    )
    return labeled.union(sketches.filter("n_shingles = 0").select(*row_cols, row_id))


def text_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each row gets ``n_shingles``, a ``component_id`` (the smallest ``doc_id`` in its connected
    component) and ``kept``, which is true if the two ids are equal. Matches are verified on the
    full sets of 64-bit shingle hashes. Pairs at the threshold are found with at least the forest's
    recall, and more similar pairs with higher probability.

    Null texts and texts without words match nothing. A text shorter than one shingle is treated as
    a single shingle. Rows with a null id can match but are never kept, and duplicate rows get
    identical results. Other columns are ignored, and an empty input gives an empty result.
    """
    with scratch_folder(docs.sparkSession, "chosen-path") as scratch:
        labeled = _label_duplicate_groups(
            docs, shingle_words, threshold, forest, scratch
        )
        kept_expr = "coalesce(doc_id = first.doc_id, false) AS kept"
        return materialize(
            labeled.selectExpr(
                "doc_id", "n_shingles", "first.doc_id AS component_id", kept_expr
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: ChosenPathForest = ChosenPathForest(),
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`text_components` group.

    The row with the smallest id is kept. The choice is arbitrary if the group has only null ids or
    that row is duplicated. Only the keys of dropped or duplicated rows are joined back. If they
    are few enough to broadcast, the other rows are filtered without shuffling their texts.
    """
    with scratch_folder(docs.sparkSession, "chosen-path") as scratch:
        labeled = _label_duplicate_groups(
            docs, shingle_words, threshold, forest, scratch
        )
        key_counts = labeled.groupBy(
            "row_key", expr("row_key = first.row_key AS stays")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter("NOT stays OR count > 1").drop("count")
        )
    keyed = docs.select(_row_key().alias("row_key"), struct("*").alias("row"))
    unique_rows = keyed.join(broadcast_if_small(duplicate_keys), "row_key", "anti")
    repeated_rows = keyed.join(
        broadcast_if_small(duplicate_keys.filter("stays")), "row_key", "semi"
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["row_key"])).select("row.*")
