"""Exact top-k inner-product search by pivot-table elimination (LAESA; Micó, Oncina and Vidal).

Every vector's distances to the pivots are computed once. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on their distance, and since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2`` it gives an upper bound on their inner product. Candidates
are scored in descending order of that bound until it drops below the k-th best score.

Queries and candidates are both hash-partitioned into blocks of bounded size. Each pair of blocks
returns at most k rows per query, so neither side is broadcast and task size stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from riskpanel.checks import require
from riskpanel.llm.batches import to_list_array
from riskpanel.llm.sampling import bounded_sample
from riskpanel.llm.vectors import dot, is_finite, to_padded_matrix
from riskpanel.sources.workspace import materialize, scratch_folder

_HIT_SCHEMA = "query_row bigint, query_id bigint, vec_id bigint, score bigint"
# Two vectors within this squared norm have an inner product that fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62
# Bounds are widened by this fraction of the squared norms, far more than any rounding error.
_ROUNDING_MARGIN = 1e-9


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` rows as pivots by farthest-first traversal."""
    indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(indices) < count and min_distances.any():
        indices.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[indices[-1]], axis=1)
        )
    return sample[indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Build the pivot table: one row per vector, with its norm and its distance to each pivot."""
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in [0, *pivots]]
    )


def score_upper_bounds(
    query_distances: np.ndarray, distances_by_pivot: np.ndarray
) -> np.ndarray:
    """Return inner-product upper bounds from a query's pivot table row and the transposed table."""
    min_distance = np.abs(distances_by_pivot - query_distances[:, None]).max(axis=0)
    squared_norms = query_distances[0] ** 2 + distances_by_pivot[0] ** 2
    return (squared_norms - min_distance**2) / 2 + _ROUNDING_MARGIN * (
        squared_norms + query_distances.max() ** 2
    )


def find_top_k(
    query: np.ndarray, vectors: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top k row indices, their scores and the number of rows scored.

    Ties go to the lower index. Rows whose upper bound is negative infinity are excluded.
    """
    order = np.argsort(-upper_bounds)[: np.isfinite(upper_bounds).sum()]
    rows = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    num_scored, batch_size = 0, 4 * k
    while num_scored < len(order) and (
        len(rows) < k or upper_bounds[order[num_scored]] >= scores[-1]
    ):
        batch_rows = order[num_scored : num_scored + batch_size]
        batch_scores = vectors[batch_rows] @ query
        num_scored = num_scored + len(batch_rows)
        batch_size = 2 * batch_size
        if len(rows) == k:
            batch_rows = batch_rows[batch_scores >= scores[-1]]
            batch_scores = batch_scores[batch_scores >= scores[-1]]
        rows = np.append(rows, batch_rows)
        scores = np.append(scores, batch_scores)
        top = np.lexsort((rows, -scores))[:k]
        rows, scores = rows[top], scores[top]
    return rows, scores, num_scored


def _add_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = pivot_distances(
            to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
        )
        distance_lists = to_list_array(
            distances.ravel(), np.arange(len(distances) + 1) * distances.shape[1]
        )
        yield batch.append_column("distances", distance_lists)


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: np.ndarray
) -> pa.Table:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
        vectors = to_padded_matrix(
            table["vector"].combine_chunks(), pivots.shape[1], np.int64
        )
        distances = to_padded_matrix(
            table["distances"].combine_chunks(), len(pivots) + 1
        )
        return table["row"].to_numpy(), table["vec_id"].to_numpy(), vectors, distances

    row_ids, vec_ids, vectors, distances = to_arrays(candidates.sort_by("vec_id"))
    distances_by_pivot = np.ascontiguousarray(distances.T)
    hits = [np.empty((4, 0), np.int64)]
    for query_row, query_id, query, query_distances in zip(*to_arrays(queries)):
        upper_bounds = np.where(
            row_ids == query_row,
            -np.inf,
            score_upper_bounds(query_distances, distances_by_pivot),
        )
        top_indices, scores, _ = find_top_k(query, vectors, upper_bounds, k)
        hits.append(
            np.stack(
                np.broadcast_arrays(query_row, query_id, vec_ids[top_indices], scores)
            )
        )
    return pa.table(list(np.hstack(hits)), ["query_row", "query_id", "vec_id", "score"])


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    pivots: int = 32,
    pivot_sample_size: int = 1024,
    block_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return the top k rows by inner product for each query, excluding the query's own row.

    ``vectors`` has ``vec_id`` and an integer ``vector``, and ``is_query`` selects the query rows.
    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Pivots are chosen
    from ``pivot_sample_size`` rows; they affect performance but never the result.

    Ties go to the smaller id. Rows with a null id are dropped, as are vectors that are null, empty,
    contain a null or could overflow a 64-bit score. Shorter vectors are zero-padded. Duplicate
    rows are treated as separate queries and candidates. Other columns are ignored, and an empty
    input gives an empty result.
    """
    require(k > 0, "k must be positive")
    vector = col("vector")
    valid_df = vectors.select(
        col("vec_id").cast("bigint"),
        vector.cast("array<bigint>"),
        is_query.alias("is_query"),
    ).filter(
        isnotnull("vec_id")
        & is_finite(vector)
        & (dot(vector, vector) <= _MAX_SQUARED_NORM)
    )
    row_count, query_count, width = valid_df.agg(
        F.count("*"), count_if("is_query"), coalesce(F.max(array_size(vector)), lit(1))
    ).first()
    sample = (
        bounded_sample(valid_df, pivot_sample_size, "vec_id").select(vector).toArrow()
    )
    pivot_vectors = choose_pivots(
        to_padded_matrix(sample["vector"].combine_chunks(), width), pivots
    )

    num_query_blocks = query_count // block_queries + 1
    num_row_blocks = row_count // block_rows + 1

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("row"), lit(num_blocks)).cast("int")

    def replicate_to_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_blocks(queries, candidates, k, pivot_vectors)

    with scratch_folder(vectors.sparkSession, "pivot-table") as scratch:
        distances_df = valid_df.withColumn(
            "row", monotonically_increasing_id()
        ).mapInArrow(
            partial(_add_pivot_distances, pivots=pivot_vectors),
            "vec_id bigint, vector array<bigint>, is_query boolean, row bigint,"
            " distances array<double>",
        )
        scratch.write("table", distances_df, "parquet")
        queries, candidates = (
            scratch.read("table", distances_df.schema, "parquet") for _ in range(2)
        )
        queries = queries.filter("is_query").withColumns(
            {
                "query_block": hash_to_block(num_query_blocks),
                "row_block": replicate_to_blocks(num_row_blocks),
            }
        )
        candidates = candidates.withColumns(
            {
                "query_block": replicate_to_blocks(num_query_blocks),
                "row_block": hash_to_block(num_row_blocks),
            }
        )
        block_keys = ("query_block", "row_block")
        hits = (
            queries.groupBy(*block_keys)
            .cogroup(candidates.groupBy(*block_keys))
            .applyInArrow(search, _HIT_SCHEMA)
        )
        rank_window = Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
        ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
        return materialize(ranked.select("query_id", "rank", "vec_id", "score"))
