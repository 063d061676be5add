"""BK-trees over 64-bit fingerprints, many trees at once.

In a BK-tree every child hangs on an edge numbered with its Hamming distance to the
parent. By the triangle inequality, whatever lies within r of a query at distance d
from a node is reached over the edges d - r to d + r. All trees grow level by level
and all queries descend together, so each step is one array operation.
"""

from __future__ import annotations

import numpy as np

from logweave.llm.byte_bpe import ragged

EDGES = 65
QUERIES = 1 << 14


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BkForest:
    """One tree for each run of equal values in ``tree``; within it all fingerprints differ."""

    def __init__(self, fingerprints: np.ndarray, tree: np.ndarray):
        self.fingerprints = fingerprints
        first = np.flatnonzero(np.diff(tree, prepend=tree[0] - 1 if len(tree) else 0))
        sizes = np.diff(np.append(first, len(tree)))
        self.root = np.repeat(first, sizes)
        items = np.flatnonzero(self.root != np.arange(len(tree)))
        parent, edges, nodes = self.root[items], [], []
        while len(items):
            edge = parent * EDGES + distance(fingerprints[items], fingerprints[parent])
            order = np.argsort(edge, kind="stable")
            items, edge = items[order], edge[order]
            begins = np.diff(edge, prepend=-1) != 0
            child = items[begins][np.cumsum(begins) - 1]
            edges.append(edge[begins])
            nodes.append(items[begins])
            items, parent = items[~begins], child[~begins]
        edges = np.concatenate([np.zeros(0, np.int64), *edges])
        order = np.argsort(edges)
        self.edges = edges[order]
        self.nodes = np.concatenate([np.zeros(0, np.int64), *nodes])[order]

    def neighbours(self, queries: np.ndarray, radius: int):
        """Pairs (query, item) of a tree's items at most ``radius`` apart, level by level."""
        nodes = self.root[queries]
        while len(queries):
            apart = distance(self.fingerprints[queries], self.fingerprints[nodes])
            near = apart <= radius
            yield queries[near], nodes[near]
            first = np.searchsorted(self.edges, nodes * EDGES + np.maximum(apart - radius, 1))
            last = np.searchsorted(self.edges, nodes * EDGES + np.minimum(apart + radius, EDGES - 1), "right")
            queries = np.repeat(queries, last - first)
            nodes = self.nodes[ragged(first, last - first)]

    def groups(self, radius: int) -> np.ndarray:
        """For each item, the first item of its tree that a chain of neighbours leads to."""
        label = np.arange(len(self.fingerprints))
        crowded = np.flatnonzero(np.bincount(self.root, minlength=len(label))[self.root] > 1)
        for at in range(0, len(crowded), QUERIES):
            for a, b in self.neighbours(crowded[at:at + QUERIES], radius):
                while len(a):
                    a, b = label[a], label[b]
                    apart = a != b
                    a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
                    np.minimum.at(label, a, b)
                    while (label != label[label]).any():
                        label = label[label]
        return label
