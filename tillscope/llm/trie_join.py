"""Hamming-distance join over binary tries of 64-bit fingerprints, vectorized across node pairs.

The tries are implicit. In a sorted fingerprint array, a node's leaves form a contiguous index range,
and its two children are the subranges whose next bit is 0 and 1.
"""

from __future__ import annotations

import numpy as np

from tillscope.llm.arrays import lengths_to_offsets
from tillscope.llm.components import union_sets

BITS = 64

# Larger frontiers are split into batches of this size to bound memory use during traversal.
_PAIR_BATCH_SIZE = 32_768


def join_tries(leaves: np.ndarray, pairs: np.ndarray, max_distance: int) -> np.ndarray:
    """Link leaves within ``max_distance`` bits and return the lowest index in each leaf's component.

    Each column of ``pairs`` holds two nodes to traverse together, as ``(a_start, a_stop, b_start,
    b_stop)``. A node may be paired with itself. Each node's leaves must be distinct and sorted
    ascending, and the second node must not precede the first.
    """
    roots = np.arange(len(leaves))
    zeros_before = [
        lengths_to_offsets((leaves >> bit) & 1 == 0).astype(np.int32)
        for bit in range(BITS)
    ]
    stack = [(BITS - 1, np.vstack([pairs, np.zeros_like(pairs[0])]).astype(np.int32))]
    while stack:
        bit, frontier = stack.pop()
        frontier = _link_leaf_pairs(frontier, leaves, roots, max_distance)
        if frontier.shape[1]:
            frontier = _expand_frontier(frontier, zeros_before[bit], max_distance)
            # Visit the closest pairs first, since their matches let other pairs be pruned.
            frontier = frontier[
                :, np.argsort(frontier[4].astype(np.uint8), kind="stable")
            ]
            for start in reversed(range(0, frontier.shape[1], _PAIR_BATCH_SIZE)):
                stack.append((bit - 1, frontier[:, start : start + _PAIR_BATCH_SIZE]))
    return roots


def _link_leaf_pairs(
    frontier: np.ndarray, leaves: np.ndarray, roots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Union matching leaf pairs and return the non-leaf pairs that are not yet fully connected."""
    a_start, a_stop, b_start, b_stop, _ = frontier
    is_leaf_pair = (a_stop - a_start == 1) & (b_stop - b_start == 1)
    a = a_start[is_leaf_pair]
    b = b_start[is_leaf_pair]
    is_match = np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance
    union_sets(roots, a[is_match], b[is_match])

    run_ids = lengths_to_offsets(roots[1:] != roots[:-1])
    is_connected = (
        (roots[a_start] == roots[b_start])
        & (run_ids[a_start] == run_ids[a_stop - 1])
        & (run_ids[b_start] == run_ids[b_stop - 1])
    )
    return frontier.compress(~(is_leaf_pair | is_connected), axis=1)


def _expand_frontier(
    frontier: np.ndarray, zeros_before: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs whose prefixes differ in at most ``max_distance`` bits."""
    a_start, a_stop, b_start, b_stop, distances = frontier
    a_split = a_start + zeros_before[a_stop] - zeros_before[a_start]
    b_split = b_start + zeros_before[b_stop] - zeros_before[b_start]
    children = np.hstack(
        [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_stop, b_split, b_stop, distances],
            [a_start, a_split, b_split, b_stop, distances + 1],
            [a_split, a_stop, b_start, b_split, distances + 1],
        ]
    )
    a_start, a_stop, b_start, b_stop, distances = children
    is_nonempty = (a_start < a_stop) & (b_start < b_stop)
    return children.compress(
        is_nonempty & (a_start <= b_start) & (distances <= max_distance), axis=1
    )
