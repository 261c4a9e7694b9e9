"""A vectorized HAT-trie (Askitis and Sinha, 2007) that counts sequences of word ids in batches.

Keys are passed as the columns of a matrix. They are stored in hash containers small enough to fit in the CPU cache,
without the prefix already consumed by the trie nodes above. An oversized container bursts: it is split in two by
leading id or, if it covers only one leading id, becomes a trie node. As a result, only common prefixes get nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BURST_THRESHOLD = 1 << 15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SLOTS_PER_KEY = 12
_SENTINEL_ID = 1 << 32

Entries = tuple[np.ndarray, np.ndarray]


class _HashContainer:
    """An open-addressing hash table of key suffixes and their counts. A zero count marks an empty slot."""

    def __init__(self, width: int) -> None:
        self.size = 0
        self._keys = np.zeros((width, 2), np.uint32)
        self._counts = np.zeros(2, np.int64)

    def entries(self) -> Entries:
        occupied = np.flatnonzero(self._counts)
        return self._keys.take(occupied, axis=1), self._counts.take(occupied)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts, growing the table as if all keys were new and shrinking it if most were duplicates."""
        if 2 * (self.size + len(counts)) > len(self._counts):
            self._resize(self.size + len(counts))
        self._insert(keys, counts)
        if _MAX_SLOTS_PER_KEY * self.size < len(self._counts):
            self._resize(self.size)

    def _resize(self, n_keys: int) -> None:
        (keys, counts), n_slots = self.entries(), 1 << (3 * n_keys + 1).bit_length()
        self.size, self._keys, self._counts = (
            0,
            np.zeros((len(keys), n_slots), np.uint32),
            np.zeros(n_slots, np.int64),
        )
        self._insert(keys, counts)

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        hashes = np.zeros(len(counts), np.uint64)
        slot_mask = len(self._counts) - 1
        for ids in keys:
            hashes = (hashes + ids) * _HASH_MULTIPLIER
        slots = (hashes >> np.uint64(64 - slot_mask.bit_length())).view(np.int64)
        while len(slots):
            # Keys that collide on an empty slot each write their index to it; the surviving write wins the slot.
            claims = np.flatnonzero(self._counts.take(slots) == 0)
            self._counts[slots[claims]] = claims
            winners = claims[self._counts.take(slots[claims]) == claims]
            self._keys[:, slots[winners]], self._counts[slots[winners]] = (
                keys.take(winners, axis=1),
                0,
            )
            self.size += len(winners)

            is_match = (self._keys.take(slots, axis=1) == keys).all(axis=0)
            np.add.at(self._counts, slots, counts * is_match)
            pending = np.flatnonzero(~is_match)
            keys = keys.take(pending, axis=1)
            counts = counts.take(pending)
            slots = (slots.take(pending) + 1) & slot_mask


class HatTrie:
    """A trie node whose children are range-partitioned by leading id.

    Each child covers the ids from its own bound up to the next. A child that is itself a node covers exactly one id.
    """

    def __init__(self, width: int, burst_keys: int = BURST_THRESHOLD) -> None:
        self._width, self._burst_keys = width, burst_keys
        self._bounds: list[int] = [0]
        self._children: list[HatTrie | _HashContainer] = [_HashContainer(width)]

    @property
    def size(self) -> int:
        """The number of distinct keys."""
        return sum(child.size for child in self._children)

    @property
    def depth(self) -> int:
        """The maximum number of trie nodes on the path to a container."""
        return 1 + max(
            (child.depth for child in self._children if isinstance(child, HatTrie)),
            default=0,
        )

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment each key by its count, which must be positive."""
        child_idx = (np.searchsorted(self._bounds, keys[0], "right") - 1).astype(
            np.min_scalar_type(len(self._bounds))
        )
        order = np.argsort(child_idx, kind="stable")
        partitions = np.split(
            order, np.searchsorted(child_idx[order], np.arange(1, len(self._bounds)))
        )
        new_children = []
        for low, high, child, indices in zip(
            self._bounds, [*self._bounds[1:], _SENTINEL_ID], self._children, partitions
        ):
            if len(indices):
                child.add(
                    keys[isinstance(child, HatTrie) :].take(indices, axis=1),
                    counts.take(indices),
                )
            is_full = (
                isinstance(child, _HashContainer) and child.size > self._burst_keys
            )
            new_children += (
                self._burst(low, high, *child.entries()) if is_full else [(low, child)]
            )
        self._bounds, self._children = map(list, zip(*new_children))

    def _burst(
        self, low: int, high: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """Redistribute the entries with leading ids in ``[low, high)``, yielding new ``(bound, child)`` pairs."""
        if len(counts) <= self._burst_keys:
            child = _HashContainer(self._width)
            child.add(keys, counts)
            yield low, child
        elif high - low == 1:
            child = HatTrie(self._width - 1, self._burst_keys)
            child.add(keys[1:], counts)
            yield low, child
        else:
            pivot = max(
                int(np.partition(keys[0], len(counts) // 2)[len(counts) // 2]), low + 1
            )
            for bounds, mask in (
                ((low, pivot), keys[0] < pivot),
                ((pivot, high), keys[0] >= pivot),
            ):
                yield from self._burst(
                    *bounds, keys.compress(mask, axis=1), counts[mask]
                )

    def entries(self) -> Entries:
        """Return all keys and counts in this subtree."""
        parts = []
        for leading_id, child in zip(self._bounds, self._children):
            keys, counts = child.entries()
            if isinstance(child, HatTrie):
                keys = np.vstack([np.full(len(counts), leading_id, np.uint32), keys])
            parts.append((keys, counts))
        return tuple(map(np.hstack, zip(*parts)))
