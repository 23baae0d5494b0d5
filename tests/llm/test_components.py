from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from riskpanel.llm.components import label_components, find_local_roots
from riskpanel.llm.tiles import (
    add_leaders,
    find_cores,
    merge_buckets,
    build_split_tiles,
)
from riskpanel.sources.folder import Folder
from tests.builders import collect_by_key, make_df
from tests.llm.graphs import min_component_ids


def test_labels_chains_stars_and_isolated_nodes_with_min_id(spark, tmp_path):
    rng = np.random.default_rng(0)
    chain = rng.permutation(40)
    star_edges = [(99, leaf) for leaf in range(40, 100)]
    edges = np.array(
        [*zip(chain, chain[1:]), *star_edges, *rng.integers(100, 300, (120, 2))]
    )
    adjacency = np.zeros((300, 300), bool)
    adjacency[tuple(edges.T)] = adjacency[tuple(edges.T[::-1])] = True
    assert list(find_local_roots(300, *edges.T)) == min_component_ids(
        range(300), adjacency
    )

    ids = rng.permutation(300).tolist()
    members_df = make_df(spark, "member bigint, first_id bigint", list(enumerate(ids)))
    edges_df = make_df(spark, "a bigint, b bigint", edges.tolist())
    components_df = label_components(members_df, edges_df, Folder(spark, str(tmp_path)))
    expected = dict(enumerate(min_component_ids(ids, adjacency)))
    assert collect_by_key(components_df, "member", "component_id") == expected


def test_tiles_have_bounded_size_and_cover_each_pair_outside_largest_core_once(spark):
    members_df = make_df(
        spark, "bucket bigint, member bigint, load int", [(1, n, 1) for n in range(200)]
    )
    cores_df = make_df(
        spark, "member bigint, core bigint", [(n, n // 140) for n in range(160)]
    )
    tiles = defaultdict(list)
    for row in build_split_tiles(members_df, cores_df, capacity=20).collect():
        tiles[row.low_lane, row.high_lane].append((row.member, row.lane))
    pair_counts = Counter(
        (a, b)
        for (low_lane, high_lane), rows in tiles.items()
        for (a, lane_a), (b, lane_b) in combinations(sorted(rows), 2)
        if low_lane == high_lane or lane_a != lane_b
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(200), 2) if pair[1] >= 140
    )
    assert max(map(len, tiles.values())) <= 60


def test_large_clusters_in_same_bucket_get_separate_cores(spark, tmp_path):
    values_df = spark.range(90).selectExpr("id AS member", "id div 50 AS value")
    oversized_bucket_df = add_leaders(
        values_df.selectExpr("1L AS bucket", "member", "1 AS load")
    )
    cores_df = find_cores(
        oversized_bucket_df,
        values_df,
        lambda a, b: a == b,
        5,
        Folder(spark, str(tmp_path)),
    )
    assert collect_by_key(cores_df.groupBy("core").count(), "core", "count") == {
        89: 40,
        49: 50,
    }


def test_merges_buckets_only_when_pair_count_decreases(spark):
    buckets = [range(0, 10), range(1, 11), range(2, 12), range(20, 31), range(30, 41)]
    rows = [
        (bucket, member, 1)
        for bucket, members in enumerate(buckets)
        for member in members
    ]
    merged_df = merge_buckets(
        add_leaders(make_df(spark, "bucket long, member long, load int", rows))
    )
    members_by_bucket = merged_df.toPandas().groupby("bucket").member.agg(sorted)
    assert sorted(members_by_bucket) == [
        list(members) for members in (range(12), *buckets[3:])
    ]
