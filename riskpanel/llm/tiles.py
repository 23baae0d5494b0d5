"""Pairwise comparison within buckets of any size, split into tiles of bounded size.

An oversized bucket is hash-partitioned into *lanes*, and each pair of lanes forms a *tile*. Such
skew usually comes from one group of near-duplicates. Members are therefore first compared with a
single pivot, and those that match form a *core*, which is connected without pairwise comparison.
A bucket's largest core gets lanes that are never paired with each other, so its cost is linear.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskpanel.functions.frames import union_all
from riskpanel.llm.batches import iter_sorted_groups
from riskpanel.llm.components import find_local_roots
from riskpanel.llm.joins import join_aggregate
from riskpanel.sources.folder import Folder

SimilarityPredicate = Callable[[Column, Column], Column]

TILE_KEY = ("bucket", "low_lane", "high_lane")
_ROWS_PER_BATCH = 50_000
# Up to this many lanes, tiling is cheaper than searching for another core.
_FEW_LANES = 8


def flag_oversized_buckets(members: DataFrame, capacity: int) -> DataFrame:
    """Drop singleton buckets from ``(bucket, member, load)`` rows and add ``is_crowded``."""
    sizes = members.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("total")
    )
    bucket_flags = sizes.filter("size > 1").selectExpr(
        "bucket", f"total > {capacity} AS is_crowded"
    )
    return join_aggregate(members, bucket_flags, "bucket")


def add_leaders(oversized: DataFrame) -> DataFrame:
    """Add each bucket's most central member as ``leader``, a struct that sorts by centrality.

    Centrality is the number of oversized buckets that contain the member, so the buckets of one
    duplicate group tend to pick the same leader.
    """
    centrality = oversized.groupBy("member").agg(count("*").alias("buckets"))
    most_central = F.max(struct("buckets", "member")).alias("leader")
    leaders = oversized.join(centrality, "member").groupBy("bucket").agg(most_central)
    return join_aggregate(oversized, leaders, "bucket").select(
        "bucket", "member", "load", "leader"
    )


def merge_buckets(with_leaders: DataFrame) -> DataFrame:
    """Merge buckets that share a leader if they overlap enough to reduce the number of pairs."""
    loads = with_leaders.groupBy("leader", "bucket").agg(F.sum("load").alias("load"))
    unmerged_costs = loads.groupBy("leader").agg(F.sum(F.pow("load", 2)).alias("apart"))
    by_leader = with_leaders.drop("bucket").distinct().groupBy("leader")
    costs = by_leader.agg(F.pow(F.sum("load"), 2).alias("united")).join(
        unmerged_costs, "leader"
    )
    bucket = expr("if(united < apart, xxhash64(leader), bucket)")
    merged = join_aggregate(with_leaders, costs, "leader").withColumn("bucket", bucket)
    return merged.select(*with_leaders.columns).distinct()


def _match_to_pivots(
    with_leaders: DataFrame, values: DataFrame, is_similar: SimilarityPredicate
) -> DataFrame:
    pivots = with_leaders.groupBy("member").agg(F.max("leader")["member"].alias("core"))
    pivot_values = values.select(
        col("member").alias("core"), col("value").alias("centre")
    )
    pairs = pivots.join(values.select("member", "value"), "member").join(
        pivot_values, "core"
    )
    return pairs.filter(is_similar(col("value"), col("centre"))).select(
        "member", "core"
    )


def find_cores(
    with_leaders: DataFrame,
    values: DataFrame,
    is_similar: SimilarityPredicate,
    capacity: int,
    scratch: Folder,
) -> DataFrame:
    """Return each ``member`` whose ``value`` matches that of a pivot, with the pivot as ``core``.

    A member's pivot is the most central leader among its buckets. A bucket can hold several
    duplicate groups, so new leaders are chosen for unmatched members that still fill many lanes.
    This repeats as long as it yields a core larger than one lane.
    """
    cores_by_pass = []
    while True:
        cores = scratch.store(
            f"cores-{len(cores_by_pass)}",
            _match_to_pivots(with_leaders, values, is_similar),
        )
        cores_by_pass.append(cores)
        lane_counts = count_lanes(with_leaders, cores, capacity)
        pending_buckets = lane_counts.filter(
            f"core_lanes > 1 AND open_lanes > {_FEW_LANES}"
        )
        if not pending_buckets.count():
            return union_all(cores_by_pass)
        unmatched = join_aggregate(
            with_leaders, pending_buckets, "bucket", "semi"
        ).join(cores, "member", "anti")
        with_leaders = scratch.store(
            f"left-over-{len(cores_by_pass)}", add_leaders(unmatched.drop("leader"))
        )


def build_single_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per bucket, for buckets that are not oversized."""
    lane_cols = (
        lit(0).cast("bigint").alias(name) for name in ("low_lane", "high_lane", "lane")
    )
    return members.select("bucket", *lane_cols, "member")


def count_lanes(oversized: DataFrame, cores: DataFrame, capacity: int) -> DataFrame:
    """Return each bucket's ``largest_core``, its ``core_lanes``, and ``open_lanes`` for the rest."""
    members = oversized.join(cores, "member", "left")
    loads = members.groupBy("bucket", "core").agg(F.sum("load").alias("load"))
    totals = loads.groupBy("bucket").agg(
        F.sum("load").alias("total"),
        F.max(when(isnotnull("core"), struct("load", "core"))).alias("largest"),
    )
    return totals.selectExpr(
        "bucket",
        "largest.core AS largest_core",
        f"ceil(coalesce(largest.load, 0) / {capacity}) AS core_lanes",
        f"ceil((total - coalesce(largest.load, 0)) / {capacity}) AS open_lanes",
    )


def build_split_tiles(
    oversized: DataFrame, cores: DataFrame, capacity: int
) -> DataFrame:
    """Build tiles covering each pair in an oversized bucket once, except within its largest core."""
    members = oversized.join(cores, "member", "left")
    lane_counts = count_lanes(oversized, cores, capacity).filter("open_lanes > 0")
    in_core = col("core") == col("largest_core")
    member_hash = xxhash64("bucket", "member")
    open_lanes = col("open_lanes")
    core_lanes = col("core_lanes")
    core_lane = open_lanes + pmod(member_hash, core_lanes)
    num_partners = when(in_core, open_lanes).otherwise(open_lanes + core_lanes)
    assignments = join_aggregate(members, lane_counts, "bucket").select(
        "bucket",
        "member",
        when(in_core, core_lane).otherwise(pmod(member_hash, open_lanes)).alias("lane"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner"),
    )
    low = "least(lane, partner) AS low_lane"
    high = "greatest(lane, partner) AS high_lane"
    return assignments.selectExpr("bucket", low, high, "lane", "member")


def compare_tiles(
    tiles: DataFrame,
    values: DataFrame,
    cores: DataFrame,
    adjacency_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return the weighted degree ``n_links`` and component ``root`` per tile and matched ``member``.

    ``adjacency_fn`` takes a tile, with the columns of ``values``, and returns its adjacency matrix.
    Each edge contributes the ``weight`` of its other endpoint, which is the number of copies that
    row represents. Pairs within the same core are excluded. Edges are aggregated inside the task
    and never shuffled.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_names = ["member", "root", "n_links"]
        buffer = []
        num_rows = 0
        for tile in iter_sorted_groups(batches, *TILE_KEY):
            left, right = np.nonzero(np.triu(adjacency_fn(tile), 1))
            if not len(left):
                continue
            member = tile["member"].to_numpy()
            lane = tile["lane"].to_numpy()
            core = tile["core"].fill_null(-1).to_numpy()
            edge_mask = (core[left] < 0) | (core[left] != core[right])
            if tile["low_lane"][0] != tile["high_lane"][0]:
                edge_mask &= lane[left] != lane[right]
            left, right = left[edge_mask], right[edge_mask]
            weights = tile["weight"].to_numpy()[np.append(right, left)]
            n_links = np.bincount(np.append(left, right), weights, len(tile)).astype(
                np.int64
            )
            roots = member[find_local_roots(len(tile), left, right)]
            buffer.append(np.stack([member, roots, n_links])[:, n_links > 0])
            num_rows += len(tile)
            if num_rows >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(buffer)), column_names)
                buffer, num_rows = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), column_names)

    tile_rows = tiles.join(values, "member").join(cores, "member", "left")
    sorted_rows = tile_rows.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "member"
    )
    return sorted_rows.mapInArrow(
        compare_partition, "member bigint, root bigint, n_links bigint"
    )
