"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across suffix groups.

Suffixes are bucketed by their first two bytes, then sorted to a shallow depth by multikey
quicksort with eight-byte keys. Remaining ties share a long common prefix and are sorted with blind
tries, which test only the bits where suffixes diverge, so each suffix is read in full once.
Groups too large for a trie are first partitioned further by quicksort.

The order is stored as a rank per suffix: the number of suffixes known to be smaller. Tied suffixes
share a rank, and sorting the suffixes by rank gives the suffix array.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbline.llm.arrays import lengths_to_offsets

SHALLOW_DEPTH = 18
TRIE_SIZE = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def _quicksort(rank: np.ndarray, indices: np.ndarray, keys: np.ndarray) -> None:
    """Refine ``rank`` in place with a three-way quicksort of each tied group on one key."""
    group = rank[indices]
    pivots = np.empty(len(rank), keys.dtype)
    while indices.size:
        # The indices are shuffled, so the last key written for each group is a random pivot.
        pivots[group] = keys
        pivot = pivots[group]
        is_less, is_equal = keys < pivot, keys == pivot
        num_less = np.bincount(group[is_less], minlength=len(rank))
        num_equal = np.bincount(group[is_equal], minlength=len(rank))
        group = group + ~is_less * (num_less[group] + ~is_equal * num_equal[group])
        rank[indices[is_equal]] = group[is_equal]
        active = np.flatnonzero(~is_equal)
        indices = indices[active]
        keys = keys[active]
        group = group[active]


class _BlindTries:
    """One binary Patricia trie per contiguous group of rows in a byte matrix.

    Inserting row i creates internal node i, which tests ``bit[i]`` and stores its children in
    ``link`` at 2i and 2i + 1. The leaf for row i is ~i. A group's first row creates no internal
    node, and its first link is the root. Duplicate rows share the leaf of their first occurrence.
    """

    def __init__(self, rows: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self.rows, self.roots = rows, 2 * offsets
        self.bit = np.zeros(len(rows), np.int64)
        self.link = np.zeros(2 * len(rows), np.int64)
        self.leaf_of = np.arange(len(rows))
        self.link[self.roots] = ~offsets
        for i in range(1, sizes.max()):
            offsets = offsets[sizes > i]
            sizes = sizes[sizes > i]
            self._insert(2 * offsets, offsets + i)

    def _side(self, row: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (self.rows[row, bit >> 3] >> (7 - (bit & 7))) & 1

    def _descend(
        self, roots: np.ndarray, row_ids: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Return the link where each row reaches a leaf or a node testing ``stop_bit`` or later."""
        slot = roots.copy()
        active = np.arange(len(row_ids))
        while active.size:
            node = self.link[slot[active]]
            can_descend = (node >= 0) & (self.bit[node] < stop_bit[active])
            active = active[can_descend]
            node = node[can_descend]
            slot[active] = 2 * node + self._side(row_ids[active], self.bit[node])
        return slot

    def _insert(self, roots: np.ndarray, row_ids: np.ndarray) -> None:
        leaf = ~self.link[
            self._descend(roots, row_ids, np.full(len(row_ids), 8 * self.rows.shape[1]))
        ]
        byte_idx = (self.rows[row_ids] != self.rows[leaf]).argmax(axis=1)
        diff_bits = self.rows[row_ids, byte_idx] ^ self.rows[leaf, byte_idx]
        differs = diff_bits != 0
        self.leaf_of[row_ids[~differs]] = leaf[~differs]
        row_ids = row_ids[differs]
        bit = (8 * byte_idx + _LEADING_ZEROS[diff_bits])[differs]
        slot = self._descend(roots[differs], row_ids, bit)
        side = self._side(row_ids, bit)
        self.bit[row_ids] = bit
        self.link[2 * row_ids + side], self.link[2 * row_ids + 1 - side] = (
            ~row_ids,
            self.link[slot],
        )
        self.link[slot] = row_ids

    def places(self) -> np.ndarray:
        """Return each row's rank, counting rows in earlier groups and smaller rows in its own."""
        nodes = self.link[self.roots]
        while (is_internal := nodes >= 0).any():
            left = lengths_to_offsets(1 + is_internal)[:-1][is_internal]
            parents = nodes[is_internal]
            nodes = np.repeat(nodes, 1 + is_internal)
            nodes[left], nodes[left + 1] = (
                self.link[2 * parents],
                self.link[2 * parents + 1],
            )
        leaf_ranks = np.empty(len(self.rows), np.int64)
        leaf_ranks[~nodes] = lengths_to_offsets(np.bincount(self.leaf_of)[~nodes])[:-1]
        return leaf_ranks[self.leaf_of]


def suffix_ranks(
    text: bytes,
    starts: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
    trie_size: int = TRIE_SIZE,
) -> np.ndarray:
    """Rank the suffixes at ``starts`` by counting those smaller in their first ``depth`` bytes.

    Two suffixes share a rank if and only if their common prefix is at least ``depth`` bytes long.
    The text is treated as right-padded with zero bytes.
    """
    padded = np.frombuffer(text + bytes(depth + 8), np.uint8)
    uint64_view = np.ndarray(len(text) + depth, ">u8", padded, strides=(1,))

    def get_keys(indices: np.ndarray | slice, pos: int, width: int) -> np.ndarray:
        return uint64_view[starts[indices] + pos] >> np.uint64(
            64 - 8 * min(width, depth - pos)
        )

    bucket = get_keys(slice(None), 0, 2).astype(np.int64)
    rank = lengths_to_offsets(np.bincount(bucket))[bucket]
    tied = np.random.default_rng(0).permutation(len(starts))
    needs_trie = np.zeros(len(starts), bool)
    for pos in range(2, depth, 8):
        group_size = np.bincount(rank[tied])[rank[tied]]
        is_small = group_size <= (trie_size if pos >= shallow_depth else 1)
        needs_trie[tied[is_small & (group_size > 1)]] = True
        tied = tied[~is_small]
        _quicksort(rank, tied, get_keys(tied, pos, 8))

    if needs_trie.any():
        indices = np.flatnonzero(needs_trie)
        indices = indices[np.argsort(rank[indices])]
        _, offsets, sizes = np.unique(
            rank[indices], return_index=True, return_counts=True
        )
        tries = _BlindTries(
            sliding_window_view(padded, depth)[starts[indices]], offsets, sizes
        )
        rank[indices] += tries.places() - np.repeat(offsets, sizes)
    return rank
