"""Deep-shallow suffix sorting within a single task.

Multikey quicksort orders the suffixes by their leading bytes. Groups that remain tied have long
common prefixes, which quicksort would rescan repeatedly, so each is sorted with a blind trie using
one full comparison per suffix (Manzini and Ferragina, "Engineering a lightweight suffix array
construction algorithm", 2004).
"""

from __future__ import annotations

import numpy as np

from formwright.llm import arrays

SHALLOW_BYTES = 32


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending row order of a byte matrix and its longest common prefix (LCP) array.

    The matrix width must be a multiple of eight bytes.
    """
    prefix_keys = (
        np.ascontiguousarray(suffixes[:, :SHALLOW_BYTES]).view(">u8").astype(np.uint64)
    )
    order, is_group_start = _multikey_quicksort(prefix_keys)

    boundaries = np.append(np.flatnonzero(is_group_start), len(order))
    tied_groups = np.flatnonzero(np.diff(boundaries) > 1)
    strings = suffixes[order].view(f"V{suffixes.shape[1]}").ravel().tolist()
    indices = list(range(len(order)))
    for start, end in zip(
        boundaries[tied_groups].tolist(), boundaries[tied_groups + 1].tolist()
    ):
        indices[start:end] = _blind_sort(strings, start, end)
    order = order[indices]

    sorted_suffixes = suffixes[order]
    mismatches = np.ones((len(order), suffixes.shape[1] + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row order of ``keys`` and a mask marking the start of each group of ties.

    Each iteration is vectorized over all unsorted groups. A group is three-way partitioned around
    a pivot key at its current depth, and only rows equal to the pivot advance to the next key.
    """
    order = np.arange(len(keys))
    is_group_start = order == 0
    depth = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    rng = np.random.default_rng(0)
    while len(active):
        starts = np.flatnonzero(is_group_start[active])
        sizes = np.diff(starts, append=len(active))
        key = keys[order[active], depth[active]]
        pivot = np.repeat(key[starts + rng.integers(sizes)], sizes)
        partition_ids = (key >= pivot).view(np.uint8) + (key > pivot)

        target = np.repeat(starts, sizes)
        for partition in range(3):
            cumulative_counts = arrays.sizes_to_offsets(partition_ids == partition)
            rank = cumulative_counts[:-1] - np.repeat(cumulative_counts[starts], sizes)
            partition_sizes = np.repeat(
                cumulative_counts[starts + sizes] - cumulative_counts[starts], sizes
            )
            target += rank * (partition_ids == partition) + partition_sizes * (
                partition_ids > partition
            )
        order[active[target]] = order[active]
        partition_ids[target] = partition_ids.copy()

        depth[active] += partition_ids == 1
        is_group_start[active] |= arrays.change_mask(partition_ids)
        is_singleton = is_group_start[active] & np.append(
            is_group_start[active[1:]], True
        )
        active = active[~is_singleton & (depth[active] < keys.shape[1])]
    return order, is_group_start


def _blind_sort(strings: list[bytes], start: int, end: int) -> list[int]:
    """Sort the indices in ``[start, end)`` by their strings, which must have equal length.

    In the blind trie, a leaf is a list of indices of identical strings. An internal node is a byte
    position and its children, keyed by their byte at that position. Skipped bytes are not stored.
    """
    trie = {0: [start]}
    for index in range(start + 1, end):
        string = strings[index]
        leaf = trie[0]
        while type(leaf) is tuple:
            position, children = leaf
            leaf = children.get(string[position]) or next(iter(children.values()))
        candidate = strings[leaf[0]]
        if candidate == string:
            leaf.append(index)
            continue

        xor_bit_length = (
            int.from_bytes(string) ^ int.from_bytes(candidate)
        ).bit_length()
        mismatch_pos = len(string) - (xor_bit_length + 7) // 8
        siblings, label = trie, 0
        while type(node := siblings[label]) is tuple and node[0] < mismatch_pos:
            siblings, label = node[1], string[node[0]]
        if type(node) is tuple and node[0] == mismatch_pos:
            node[1][string[mismatch_pos]] = [index]
        else:
            siblings[label] = mismatch_pos, {
                candidate[mismatch_pos]: node,
                string[mismatch_pos]: [index],
            }

    indices, stack = [], [trie[0]]
    while stack:
        if type(node := stack.pop()) is tuple:
            stack += [node[1][label] for label in sorted(node[1], reverse=True)]
        else:
            indices += node
    return indices
