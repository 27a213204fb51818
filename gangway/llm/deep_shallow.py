"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes by their first few bytes. It is slow on the long common prefixes found in repeated
text, so each remaining group of ties is sorted with a blind trie, which inspects only the bytes that differ.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from gangway.llm.batches import sizes_to_segment_ids

# Must be a multiple of eight, because the quicksort compares eight bytes at a time.
SHALLOW_DEPTH = 32


def sort_suffixes(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each entry's common prefix length with the previous entry)."""
    order, is_group_start = _shallow_sort(suffixes)
    suffix_array = order.tolist()
    for start, end in pairwise(
        [*np.flatnonzero(is_group_start).tolist(), len(suffix_array)]
    ):
        if end - start > 1:
            suffix_array[start:end] = _blind_sort(suffixes, suffix_array[start:end])
    lcp = [
        common_prefix_length(prev, curr)
        for prev, curr in pairwise([b"", *(suffixes[i] for i in suffix_array)])
    ]
    return np.array(suffix_array, np.int64), np.array(lcp, np.int64)


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if left == right:
        return len(left)
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _shallow_sort(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sort by the first ``SHALLOW_DEPTH`` bytes. Return the order and a mask marking the start of each group of ties.

    Each iteration does a three-way partition of every unfinished group around its own pivot. The partition equal to
    the pivot advances to the next key.
    """
    keys = (
        np.array(suffixes, f"S{SHALLOW_DEPTH}")
        .view(">u8")
        .astype(np.uint64)
        .reshape(-1, SHALLOW_DEPTH // 8)
    )
    order = np.arange(len(keys))
    active = np.arange(len(keys))
    is_group_start = order == 0
    depth = np.zeros(len(keys), np.int64)
    rng = np.random.default_rng(0)
    while len(active):
        starts = np.flatnonzero(is_group_start[active])
        sizes = np.diff(starts, append=len(active))
        active_keys = keys[order[active], depth]
        pivot = np.repeat(active_keys[starts + rng.integers(sizes)], sizes)
        partition = (
            3 * sizes_to_segment_ids(sizes)
            + (active_keys >= pivot)
            + (active_keys > pivot)
        )
        perm = np.argsort(partition, kind="stable")
        order[active], partition, depth = (
            order[active][perm],
            partition[perm],
            (depth + (active_keys == pivot))[perm],
        )
        is_group_start[active[1:]] |= partition[1:] != partition[:-1]
        unfinished = (np.bincount(partition)[partition] > 1) & (depth < keys.shape[1])
        active = active[unfinished]
        depth = depth[unfinished]
    return order, is_group_start


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort the indices in ``group`` by their suffixes, using a blind trie.

    A leaf is a list of indices of equal suffixes. An internal node is a tuple of the depth at which its children
    differ and a dict of those children, keyed by their byte at that depth (empty if the suffix ends there). The bytes
    between nodes are not stored.
    """
    trie: dict = {b"": [group[0]]}
    for index in group[1:]:
        suffix, node = suffixes[index], trie[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_suffix = suffixes[node[0]]
        if suffix == leaf_suffix:
            node.append(index)
            continue
        branch_depth, children, symbol = (
            common_prefix_length(suffix, leaf_suffix),
            trie,
            b"",
        )
        while isinstance(node := children[symbol], tuple) and node[0] < branch_depth:
            children, symbol = node[1], suffix[node[0] : node[0] + 1]
        if not (isinstance(node, tuple) and node[0] == branch_depth):
            node = children[symbol] = (
                branch_depth,
                {leaf_suffix[branch_depth : branch_depth + 1]: node},
            )
        node[1][suffix[branch_depth : branch_depth + 1]] = [index]

    sorted_indices, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node[1][symbol] for symbol in sorted(node[1], reverse=True))
        else:
            sorted_indices.extend(node)
    return sorted_indices
