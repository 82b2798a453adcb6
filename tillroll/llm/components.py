"""Connected components of the few edges that a task holds in memory."""

from __future__ import annotations

import numpy as np


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a few edges held in memory, and the smallest node each can reach."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        best = root.copy()
        for side in (left, right, root[left], root[right]):
            np.minimum.at(best, side, low)
        best = best[best]
        if np.array_equal(best, root):
            return nodes, nodes[root]
        root = best
