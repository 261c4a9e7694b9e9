"""Sorted runs of word windows and their counts, spilled by a trie, shuffled by Spark and merged within a task.

Each run carries its own word dictionary, so tasks need no shared word ids and no vocabulary has to be broadcast.
Windows are sorted word by word in byte order. Those that reach the end of their piece are padded with empty words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

PACKED_RUN_SCHEMA = "words binary, ids binary, counts binary"

Window = tuple[bytes, ...]


def _compress_array(numbers: np.ndarray) -> bytes:
    """Split the array into byte planes and compress it, since the high-order bytes are nearly all zero."""
    return zstandard.compress(numbers.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _decompress_array(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _argsort_windows(ids: np.ndarray, n_words: int, sort_kind: str) -> np.ndarray:
    """Return the windows' sort order. Ids are packed into an int64 key, replaced by its rank before it overflows."""
    order = np.arange(ids.shape[1])
    keys = np.zeros(ids.shape[1], np.int64)
    key_bound = 1
    for next_ids in ids:
        if key_bound * n_words >= 2**63:
            prefix_order = np.argsort(keys, kind=sort_kind)
            order = order[prefix_order]
            keys = keys[prefix_order]
            keys = np.cumsum(np.diff(keys, prepend=keys[:1]) > 0)
            key_bound = len(order)
        keys = keys * n_words + next_ids.take(order)
        key_bound = key_bound * n_words
    return order[np.argsort(keys, kind=sort_kind)]


@dataclass(frozen=True)
class SortedRun:
    """Distinct windows in ascending order with their ``counts``. Each column of ``ids`` indexes into ``words``."""

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        words: pa.Array,
        ids: np.ndarray,
        counts: np.ndarray,
        sort_kind: str = "quicksort",
    ) -> SortedRun:
        """Sort the windows and sum the counts of duplicates. ``words`` must be distinct."""
        ranks = pc.rank(words).to_numpy().astype(np.int32) - 1
        order = _argsort_windows(ranks.take(ids), len(words), sort_kind)
        ids = ids.take(order, axis=1)
        group_starts = np.flatnonzero(
            np.r_[True, (ids[:, 1:] != ids[:, :-1]).any(axis=0)]
        )
        return cls(
            words,
            ids.take(group_starts, axis=1),
            np.add.reduceat(counts.take(order), group_starts),
        )

    @classmethod
    def merged(cls, packed_runs: pa.Table) -> SortedRun:
        """Merge :data:`PACKED_RUN_SCHEMA` rows into one run. NumPy's stable sort detects and merges presorted runs."""
        joined_words = pa.array(
            map(zstandard.decompress, packed_runs["words"].to_pylist()),
            pa.large_binary(),
        )
        word_lists = pc.split_pattern(joined_words, b" ")
        words = word_lists.values.dictionary_encode()
        counts = [
            _decompress_array(data, "<i8") for data in packed_runs["counts"].to_pylist()
        ]
        ids = [
            words.indices.to_numpy()[offset:].take(
                _decompress_array(data.as_py(), "<i4").reshape(-1, len(run_counts))
            )
            for offset, data, run_counts in zip(
                word_lists.offsets.to_numpy(), packed_runs["ids"], counts
            )
        ]
        return cls.of(
            words.dictionary, np.hstack(ids), np.concatenate(counts), "stable"
        )

    def packed(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the run as a :data:`PACKED_RUN_SCHEMA` row, dropping unused words."""
        encoded_ids = pa.array(self.ids.ravel()).dictionary_encode()
        words = pa.LargeListArray.from_arrays(
            [0, len(encoded_ids.dictionary)], self.words.take(encoded_ids.dictionary)
        )
        joined_words = pc.binary_join(words, pa.scalar(b" ", self.words.type))[
            0
        ].as_py()
        arrays = encoded_ids.indices.to_numpy().astype("<i4"), self.counts.astype("<i8")
        return zstandard.compress(joined_words, 1), *map(_compress_array, arrays)

    def __len__(self) -> int:
        return len(self.counts)

    def __getitem__(self, at: int) -> Window:
        return tuple(
            self.words[word_id].as_py() for word_id in self.ids[:, at].tolist()
        )

    def split(self, boundaries: Sequence[Window]) -> Iterator[SortedRun]:
        """Range-partition the run at the ascending ``boundaries``, each an inclusive lower bound."""
        offsets = [
            0,
            *(bisect_left(self, boundary) for boundary in boundaries),
            len(self),
        ]
        return (
            SortedRun(self.words, self.ids[:, low:high], self.counts[low:high])
            for low, high in zip(offsets, offsets[1:])
        )

    def prefix_counts(self, min_count: int) -> Iterator[pa.RecordBatch]:
        """Yield ``(phrase, count)`` batches for the empty prefix and those occurring at least ``min_count`` times.

        Only the first and last prefix of each length can continue in an adjacent run, so those are always emitted.
        """
        yield pa.record_batch({"phrase": [""], "count": [self.counts.sum()]})
        is_word = pc.binary_length(self.words).to_numpy() > 0
        is_group_start = np.arange(len(self)) == 0
        for length, last_ids in enumerate(self.ids, 1):
            is_group_start[1:] |= last_ids[1:] != last_ids[:-1]
            group_starts = np.flatnonzero(is_group_start)
            totals = np.add.reduceat(self.counts, group_starts)
            emit_mask = (
                (totals >= min_count)
                | (group_starts == 0)
                | (group_starts == group_starts[-1])
            )
            emit_mask &= is_word[last_ids[group_starts]]
            words = [
                self.words.take(ids)
                for ids in self.ids[:length, group_starts[emit_mask]]
            ]
            phrases = pc.binary_join_element_wise(
                *words, pa.scalar(b" ", self.words.type)
            )
            yield pa.record_batch(
                {"phrase": phrases.cast(pa.string()), "count": totals[emit_mask]}
            )
