"""Average-linkage (UPGMA) hierarchical clustering kernels.

The nearest-neighbour-chain algorithm finds the same merges as the naive
method for average linkage in O(n^2) time and memory (Murtagh 1983).  Merges
are then sorted by height and renumbered with a union-find, so merge ``m``
creates cluster ``n + m`` and each merge names its children smaller first.
Leaf order is a depth-first walk from the root, smaller child first.
"""

from __future__ import annotations

import numpy as np


def pairwise_distances(x: np.ndarray) -> np.ndarray:
    """Euclidean distance matrix of the rows of ``x``."""
    sq = np.einsum("ij,ij->i", x, x)
    d2 = sq[:, None] + sq[None, :] - 2.0 * (x @ x.T)
    np.maximum(d2, 0.0, out=d2)
    d = np.sqrt(d2)
    # Exact zeros on the diagonal and symmetric by construction.
    d = (d + d.T) / 2.0
    np.fill_diagonal(d, 0.0)
    return d


def upgma(x: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Average linkage of the rows of ``x``; returns an (n-1, 4) merge table.

    Columns: left id, right id (left < right), height, leaves below.  With
    ``weights`` each row starts as a cluster of that many members, so
    distances between clusters average over members (used for reduced data).
    """
    n = len(x)
    if n < 2:
        return np.zeros((0, 4))
    w = np.ones(n) if weights is None else np.asarray(weights, dtype=float).copy()
    leaves = np.ones(n)
    d = pairwise_distances(np.asarray(x, dtype=float))
    np.fill_diagonal(d, np.inf)
    active = np.ones(n, dtype=bool)
    raw = []
    height = np.zeros(n)
    chain: list[int] = []
    remaining = n
    while remaining > 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        a = chain[-1]
        row = np.where(active, d[a], np.inf)
        row[a] = np.inf
        b = int(np.argmin(row))
        if len(chain) > 1 and row[chain[-2]] <= row[b]:
            b = chain[-2]
        if len(chain) > 1 and b == chain[-2]:
            chain.pop()
            chain.pop()
            lo, hi = (a, b) if a < b else (b, a)
            # Equal distances may round apart; a merge never lies below its parts.
            h = height[hi] = max(d[lo, hi], height[lo], height[hi])
            new = (w[lo] * d[lo] + w[hi] * d[hi]) / (w[lo] + w[hi])
            raw.append((lo, hi, h, leaves[lo] + leaves[hi]))
            # The merged cluster lives on in slot ``hi``.
            w[hi] += w[lo]
            leaves[hi] += leaves[lo]
            active[lo] = False
            d[hi, :] = new
            d[:, hi] = new
            d[lo, :] = np.inf
            d[:, lo] = np.inf
            d[hi, hi] = np.inf
            remaining -= 1
        else:
            chain.append(b)
    raw_arr = np.array(raw, dtype=float)
    order = np.argsort(raw_arr[:, 2], kind="mergesort")
    raw_arr = raw_arr[order]
    # Union-find over slots: translate slot pairs into cluster ids.
    parent = np.arange(2 * n - 1)
    cluster_of = np.arange(n)

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    out = np.zeros((n - 1, 4))
    for m, (sa, sb, h, size) in enumerate(raw_arr):
        ra, rb = find(cluster_of[int(sa)]), find(cluster_of[int(sb)])
        out[m] = (min(ra, rb), max(ra, rb), h, size)
        parent[ra] = n + m
        parent[rb] = n + m
    return out


def leaf_order(merges: np.ndarray, n: int) -> np.ndarray:
    """Leaves in depth-first order from the root, smaller child first."""
    if n == 1:
        return np.array([0])
    order = []
    stack = [2 * n - 2]
    while stack:
        node = stack.pop()
        if node < n:
            order.append(node)
        else:
            left, right = merges[node - n, 0], merges[node - n, 1]
            stack.append(int(right))
            stack.append(int(left))
    return np.array(order, dtype=np.int64)
