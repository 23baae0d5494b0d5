"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partially aggregated minimum and a join that adaptive query execution can split, so
high-degree nodes and giant components are never collected in a single task. Each iteration is
checkpointed to shared storage.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from riskpanel.llm.joins import join_aggregate
from riskpanel.sources.folder import Folder


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, computed in memory."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_aggregate(
        edges, min_neighbours.withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_aggregate(edges, min_neighbours, "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return degrees.filter("degree > 1 AND smallest < node").count() == 0


def label_components(
    members: DataFrame, links: DataFrame, scratch: Folder
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``member``'s connected component.

    ``links`` is a two-column edge list of members; edges may be in either direction and may contain
    duplicates. The returned DataFrame reads from ``scratch``.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = edges.filter("high > low").distinct()
    for iteration in count():
        edges = scratch.store(f"edges-{iteration}", edges)
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))

    roots = edges.select(col("high").alias("member"), col("low").alias("root"))
    member_roots = members.join(roots, "member", "left").withColumn(
        "root", coalesce("root", "member")
    )
    labels = member_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_aggregate(member_roots, labels, "root").drop("root")
