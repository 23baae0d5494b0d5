"""Chosen-path trees for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each node samples ``1 / threshold`` signature positions on average. Each set in the node is routed
to one child per sampled position, keyed by the set's MinHash value at that position. Two sets at
the similarity threshold share one child per shared node in expectation, while less similar sets
are quickly separated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from riskpanel.llm.batches import (
    lengths_to_offsets,
    splitmix64,
    segment_ids,
    segment_positions,
)


@dataclass(frozen=True)
class ChosenPathForest:
    """Parameters of a chosen-path forest. Node sizes are checked every ``stride`` levels.

    A node is a leaf if it has at most ``leaf_sets`` sets and roughly ``leaf_shingles`` shingles.
    After ``strides`` strides, a node up to ``tiled_lanes`` times that size, excluding its largest
    group of duplicates, is compared in tiles. A larger node becomes the root of a second forest,
    which may grow another ``deep_strides`` strides. Each forest gets half of the false negative
    budget implied by ``recall``.
    """

    recall: float = 0.999
    tokens: int = 256
    stride: int = 4
    strides: int = 2
    deep_strides: int = 4
    tiled_lanes: int = 16
    leaf_sets: int = 256
    leaf_shingles: int = 1 << 19
    seed: int = 0

    def trees(self, threshold: float, strides: int) -> int:
        """Return the minimum number of trees that meets the recall target after ``strides`` strides."""
        min_children, extra_prob = divmod(1 / threshold, 1)
        matches = np.arange(self.tokens + 1)
        binomial_coeffs = np.array([math.comb(self.tokens, k) for k in matches], float)
        match_pmf = (
            binomial_coeffs
            * threshold**matches
            * (1 - threshold) ** (self.tokens - matches)
        )
        miss_prob = np.zeros(len(matches))
        for _ in range(self.stride * strides):
            child_miss_prob = 1 - matches / self.tokens * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_prob + extra_prob * child_miss_prob
            )
        return next(
            num_trees
            for num_trees in count(1)
            if 2 * match_pmf @ miss_prob**num_trees <= 1 - self.recall
        )

    def descend(
        self,
        signatures: np.ndarray,
        set_indices: np.ndarray,
        nodes: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (signature row, node) pairs ``stride`` levels down the trees."""
        for _ in range(self.stride):
            node_hashes = splitmix64(nodes + np.uint64(self.seed + 1))
            child_offsets = lengths_to_offsets(
                (1 / threshold + node_hashes / 2.0**64).astype(np.int64)
            )
            parents = segment_ids(child_offsets)
            branch_hashes = splitmix64(
                node_hashes[parents]
                + segment_positions(child_offsets).astype(np.uint64)
            )
            set_indices = set_indices[parents]
            positions = (branch_hashes % np.uint64(self.tokens)).astype(np.int64)
            nodes = splitmix64(branch_hashes ^ signatures[set_indices, positions])
        return set_indices, nodes
