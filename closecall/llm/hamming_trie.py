"""Find 64-bit fingerprints within a Hamming distance using a binary trie self-join in one task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAIRS_PER_BATCH = 1 << 16


class TrieForest(NamedTuple):
    """A forest of path-compressed tries. Leaves are stored first, in fingerprint order.

    For each node, `bits` is an arbitrary fingerprint from its subtree and `open_bits` is a mask of
    the bits that vary within that subtree. All other bits are fixed across the subtree.
    """

    bits: np.ndarray
    open_bits: np.ndarray
    left: np.ndarray
    right: np.ndarray


def build_tries(fingerprints: np.ndarray, same_trie: np.ndarray) -> TrieForest:
    """Build tries bottom-up from unsigned fingerprints, distinct and sorted within each trie.

    `same_trie[i]` is true if fingerprints `i` and `i + 1` belong to the same trie. Each such
    adjacent pair produces an internal node at the height of its most significant differing bit.
    """
    n = len(fingerprints)
    tries = TrieForest(
        np.tile(fingerprints, 2),
        np.zeros(2 * n, np.uint64),
        *np.zeros((2, 2 * n), np.int64),
    )
    powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
    heights = np.searchsorted(
        powers, fingerprints[1:] ^ fingerprints[:-1], side="right"
    )
    # For the first and last leaf of each completed subtree, track its root and the opposite leaf.
    subtree_root = np.arange(n)
    opposite_leaf = np.arange(n)
    for height in np.unique(heights[same_trie]):
        splits = np.flatnonzero(same_trie & (heights == height))
        nodes = n + splits
        left = subtree_root[splits]
        right = subtree_root[splits + 1]
        tries.left[nodes], tries.right[nodes] = left, right
        diff_bits = tries.bits[left] ^ tries.bits[right]
        tries.open_bits[nodes] = (
            tries.open_bits[left] | tries.open_bits[right] | diff_bits
        )
        first = opposite_leaf[splits]
        last = opposite_leaf[splits + 1]
        subtree_root[first] = subtree_root[last] = nodes
        opposite_leaf[first], opposite_leaf[last] = last, first
    return tries


def iter_close_leaf_pairs(
    tries: TrieForest, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all leaf pairs in the same trie that differ in at most `max_distance` bits.

    Traversal starts from the two children of every internal node and expands the higher node of
    each pair. Each step fixes more bits, and a pair is pruned as soon as too many of the bits fixed
    on both sides differ. Depth-first order bounds memory use.
    """
    internal_nodes = np.flatnonzero(tries.open_bits)
    stack = [(tries.left[internal_nodes], tries.right[internal_nodes])]
    while stack:
        a, b = stack.pop()
        if len(a) > PAIRS_PER_BATCH:
            stack.append((a[PAIRS_PER_BATCH:], b[PAIRS_PER_BATCH:]))
            a, b = a[:PAIRS_PER_BATCH], b[:PAIRS_PER_BATCH]
        varying_mask = tries.open_bits[a] | tries.open_bits[b]
        min_distance = np.bitwise_count((tries.bits[a] ^ tries.bits[b]) & ~varying_mask)
        in_range = min_distance <= max_distance
        are_leaves = varying_mask == 0
        yield a[in_range & are_leaves], b[in_range & are_leaves]

        a = a[in_range & ~are_leaves]
        b = b[in_range & ~are_leaves]
        if len(a):
            is_higher = tries.open_bits[a] > tries.open_bits[b]
            higher = np.where(is_higher, a, b)
            lower = np.where(is_higher, b, a)
            stack.append(
                (np.append(tries.left[higher], tries.right[higher]), np.tile(lower, 2))
            )


def find_component_roots(tries: TrieForest, max_distance: int) -> np.ndarray:
    """Return the smallest leaf index in each leaf's connected component, using union-find.

    Two leaves are adjacent if they are in the same trie and within `max_distance` of each other.
    """
    roots = np.arange(len(tries.bits) // 2)
    for a, b in iter_close_leaf_pairs(tries, max_distance):
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots
