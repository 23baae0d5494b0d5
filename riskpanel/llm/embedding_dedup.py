"""Near-duplicate detection for embeddings using spherical-cap filters and cosine verification.

Each vector matches a dozen or more filters, so only a compact sketch is shuffled to each bucket.
Full vectors are sent only to oversized buckets and those whose sketches yield a candidate pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    array_size,
    col,
    exists,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from riskpanel.checks import require
from riskpanel.llm.batches import to_list_array, flatten_list_array, segment_ids
from riskpanel.llm.coarse_vectors import prefilter_buckets, sketch_vectors
from riskpanel.llm.components import label_components
from riskpanel.llm.joins import join_aggregate
from riskpanel.llm.product_code import ProductCode, build_product_code, normalize_rows
from riskpanel.llm.tiles import (
    add_leaders,
    compare_tiles,
    find_cores,
    build_split_tiles,
    build_single_tiles,
)
from riskpanel.llm.vectors import dot, is_finite, to_padded_matrix
from riskpanel.sources.workspace import broadcast_if_small, materialize, scratch_folder

# Scale the number of filters with the table size to keep each bucket at about 100 vectors.
_FILTERS_PER_VECTOR = 0.125


def _add_filters(
    batches: Iterator[pa.RecordBatch], code: ProductCode
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = normalize_rows(to_padded_matrix(batch["value"], code.width))
        batch = batch.append_column(
            "filters", to_list_array(*code.decode(unit_vectors))
        )
        yield batch.append_column("sketch", sketch_vectors(unit_vectors))


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of ``value``, used as a join key to avoid shuffling the vectors."""
    hashes = (xxhash64(lit(salt), "value").alias(salt) for salt in ("high", "low"))
    return struct(*hashes).alias("fingerprint")


def _find_links_in_first_filter(
    tile: pa.RecordBatch, width: int, threshold: float
) -> np.ndarray:
    """Return a mask of linked pairs with no earlier filter in common, so each is counted once."""
    unit_vectors = normalize_rows(to_padded_matrix(tile["value"], width))
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    if len(linked_rows):
        filters, offsets = flatten_list_array(tile["filters"].take(linked_rows))
        is_earlier = filters < tile["bucket"][0].as_py()
        earlier_filters, columns = np.unique(filters[is_earlier], return_inverse=True)
        membership = np.zeros((len(linked_rows), len(earlier_filters)), np.float32)
        membership[segment_ids(offsets)[is_earlier], columns] = 1
        adjacency[np.ix_(linked_rows, linked_rows)] &= membership @ membership.T == 0
    return adjacency


def _within_half_angle(vector: Column, centre: Column, threshold: float) -> Column:
    """Check whether ``vector`` is within half the threshold angle of ``centre``.

    By the triangle inequality for angles, any two such vectors are linked to each other.
    """

    def max_abs_scale(values: Column) -> Column:
        max_abs = greatest(array_max(values), -array_min(values))
        return zip_with(
            values, array_repeat(max_abs, array_size(values)), lambda x, y: x / y
        )

    vector = max_abs_scale(vector)
    centre = max_abs_scale(centre)
    cosine = dot(vector, centre) / sqrt(dot(vector, vector) * dot(centre, centre))
    return cosine >= math.sqrt((1 + threshold) / 2) + 1e-9


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find connected components of vectors linked by cosine similarity of at least ``threshold``.

    Returns one row per input row. ``n_links`` is the number of other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` in the component, and ``kept`` flags the row with
    that id. Links are verified in double precision. A pair exactly at the threshold is found with
    a probability of about ``recall``; more similar pairs are more likely to be found.

    Identical vectors are processed once and linked to each other. A vector that is null, empty or
    zero, or contains a null or non-finite element, has no links. Shorter vectors are zero-padded.
    A row with a null id can be linked but is never kept, and duplicate rows get identical results.
    Other columns are ignored, and empty input produces an empty result.
    """
    require(
        0.5 <= threshold <= 1 and 0 < recall <= 0.9999,
        "threshold or recall is out of range",
    )
    vector = col("embedding")
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    valid_rows = embeddings.filter(is_valid).select(vec_id, vector.alias("value"))
    unlinked = embeddings.filter(~is_valid).select(
        vec_id, lit(0), vec_id.alias("component_id")
    )

    with scratch_folder(embeddings.sparkSession, "cap-filters") as scratch:
        deduplicated = valid_rows.groupBy("value").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("weight")
        )
        member_id = monotonically_increasing_id().alias("member")
        members = scratch.store(
            "items", deduplicated.select("*", member_id, _vector_fingerprint())
        )
        count, width = members.agg(F.count("*"), F.max(array_size("value"))).first()
        code = build_product_code(
            width or 0, round(count * _FILTERS_PER_VECTOR), threshold, recall, seed
        )

        vectors = members.select("member", "weight", "value")
        schema = f"{vectors.schema.toDDL()}, filters array<bigint>, sketch binary"
        decoded = vectors.mapInArrow(partial(_add_filters, code=code), schema)
        decoded = scratch.store("values", decoded)
        vectors = decoded.drop("sketch")
        postings = decoded.selectExpr("explode(filters) AS bucket", "member", "sketch")
        hot_buckets = (
            postings.groupBy("bucket").count().filter(col("count") > tile_rows)
        )
        hot_buckets = broadcast_if_small(
            scratch.store("large", hot_buckets.select("bucket"))
        )
        candidates = prefilter_buckets(
            postings.join(hot_buckets, "bucket", "anti"), threshold
        )

        hot_postings = postings.join(hot_buckets, "bucket", "semi").selectExpr(
            "bucket", "member", "1 AS load"
        )
        hot_postings = scratch.store("crowded", add_leaders(hot_postings))
        is_close = partial(_within_half_angle, threshold=threshold)
        cores = find_cores(hot_postings, vectors, is_close, tile_rows, scratch)
        tiles = build_single_tiles(candidates).union(
            build_split_tiles(hot_postings, cores, tile_rows)
        )
        tiles = broadcast_if_small(scratch.store("tiles", tiles))
        verify = partial(
            _find_links_in_first_filter, width=code.width, threshold=threshold
        )
        verified_links = compare_tiles(tiles, vectors, cores, verify).groupBy(
            "member", "root"
        )
        verified_links = verified_links.agg(F.sum("n_links").alias("n_links"))

        weighted_cores = cores.join(members.select("member", "weight"), "member")
        core_totals = weighted_cores.groupBy("core").agg(F.sum("weight").alias("total"))
        implied_links = join_aggregate(weighted_cores, core_totals, "core")
        links = verified_links.union(
            implied_links.selectExpr("member", "core", "total - weight")
        )
        links = scratch.store("links", links)

        degrees = links.groupBy("member").agg(F.sum("n_links").alias("n_links"))
        labelled = label_components(
            members.drop("value"), links.select("member", "root"), scratch
        )
        components = labelled.join(degrees, "member", "left").selectExpr(
            "fingerprint",
            "coalesce(n_links, 0) + weight - 1 AS n_links",
            "component_id",
        )
        linked = valid_rows.select("vec_id", _vector_fingerprint()).join(
            components, "fingerprint"
        )
        result = linked.drop("fingerprint").union(unlinked)
        is_kept = expr("coalesce(vec_id = component_id, false)")
        return materialize(result.withColumn("kept", is_kept))
