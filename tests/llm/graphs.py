"""Reference connected components (flood fill) for validating the distributed implementation."""

import numpy as np


def min_component_ids(ids, adjacency):
    """Return the smallest non-null ID in each node's component, given an adjacency matrix."""
    labels = {}
    for start in range(len(ids)):
        if start not in labels:
            visited = np.arange(len(ids)) == start
            while (
                expanded := visited | adjacency[visited].any(axis=0)
            ).sum() > visited.sum():
                visited = expanded
            component = np.flatnonzero(visited).tolist()
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            labels |= dict.fromkeys(component, min_id)
    return [labels[node] for node in range(len(ids))]
