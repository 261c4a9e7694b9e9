"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search (Wu and Manber, 1994).

The symbols are words and the patterns are the benchmark's word windows (n-grams). The words ending at the search
position form a block, whose shift table entry gives the distance that can be skipped without missing a match.
On a zero shift, the block hash selects a bucket of patterns, a prefix hash narrows it down, and a word-by-word
comparison verifies the match. Each pattern length has its own tables, so that one very short item does not
reduce the shifts for all the others. Documents are searched within their partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.batches import (
    to_utf8_bytes,
    build_list_array,
    expand_ranges,
    records,
    find_run_starts,
    mix64,
    broadcast_model,
    make_text_udf,
)
from hazecast.llm.columns import columns_except, unique_column_name, sanitize_text
from hazecast.session import materialize

WINDOW_WORDS = 10
# The tables for this much benchmark text take about 150 MB.
PASS_BYTES = 16 << 20

# Lowercase A-Z, keep digits, a-z and non-ASCII bytes, and map everything else to a space (the word separator).
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_LANE_WORDS = 128
_PREFIX_BITS = 36


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts into a flat word array and per-text start offsets, ending with the total word count."""
    normalized = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
    is_word_byte = np.frombuffer(normalized, np.uint8) != 32
    word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    offsets = np.r_[0, np.cumsum(word_bounds[1::2] - word_bounds[::2])]
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(
        word_bounds[::2], np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def _hash_windows(
    symbols: np.ndarray, ends: np.ndarray, length: int, bits: int
) -> np.ndarray:
    """Compute a ``bits``-bit hash of the ``length`` symbols ending at each position in ``ends`` (inclusive)."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + symbols[ends - offset])
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _deduplicate_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position per distinct window, and the pattern ID of every input window."""
    pattern_ids = np.zeros(len(starts), np.int64)
    n_symbols = int(symbols.max()) + 1
    for offset in range(length):
        pattern_ids = np.unique(
            pattern_ids * n_symbols + symbols[starts + offset], return_inverse=True
        )[1]
    pattern_starts = np.empty(pattern_ids.max() + 1, np.int32)
    pattern_starts[pattern_ids] = starts
    return pattern_starts, pattern_ids


class PatternTable:
    """Wu-Manber tables for distinct patterns, each the ``length`` symbols beginning at a position in ``starts``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> None:
        self._symbols = symbols
        self._starts = starts
        self.length = length
        self._block = min(3, (self.length + 1) // 2)
        self._bits = min(max((len(starts) * length).bit_length() + 2, 16), 26)
        ends = starts + length - 1

        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[
                _hash_windows(symbols, ends - shift, self._block, self._bits)
            ] = shift
        keys = self._keys(symbols, ends)
        self._order = np.argsort(keys).astype(np.int32)
        self._buckets = keys[self._order]

    def _keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_windows(
            symbols, ends - self._block, self.length - self._block, _PREFIX_BITS
        )
        return (
            _hash_windows(symbols, ends, self._block, self._bits) << _PREFIX_BITS
            | prefix_hashes
        )

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Return candidate match ends: visited positions with a zero shift. The scan is vectorized across lanes."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                _hash_windows(symbols, cursors, self._block, self._bits)
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_ends)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern ID of every match."""
        ends = self.candidates(symbols)
        keys = self._keys(symbols, ends)
        end_idx, entry_idx = expand_ranges(
            np.searchsorted(self._buckets, keys),
            np.searchsorted(self._buckets, keys, "right"),
        )
        match_starts = ends[end_idx] - self.length + 1
        pattern_ids = self._order[entry_idx]
        for offset in range(self.length):
            is_match = (
                symbols[match_starts + offset]
                == self._symbols[self._starts[pattern_ids] + offset]
            )
            match_starts = match_starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return match_starts, pattern_ids


class _BenchmarkIndex:
    """Search index over the word windows of a set of benchmark items."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        words, text_offsets = _words(texts)
        self._item_ids = pa.array(item_ids, pa.string())
        self._vocabulary = words.unique()
        symbols = self._symbols(words)
        lengths = np.minimum(np.diff(text_offsets), window_words)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]):
            items = np.flatnonzero(lengths == length)
            item_idx, window_starts = expand_ranges(
                text_offsets[items], text_offsets[items + 1] - length + 1
            )
            starts, pattern_ids = _deduplicate_windows(symbols, window_starts, length)
            pair_keys = np.sort(pattern_ids * len(texts) + items[item_idx])
            postings = np.divmod(pair_keys[find_run_starts(pair_keys)], len(texts))
            self._tables.append(
                (
                    PatternTable(symbols, starts, int(length)),
                    postings[0],
                    postings[1].astype(np.int32),
                )
            )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its 1-based vocabulary ID, or to 0 if it is out of vocabulary."""
        return (
            pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)

    def search(self, texts: pa.Array) -> pa.StructArray:
        words, text_offsets = _words(to_utf8_bytes(texts))
        symbols = self._symbols(words)
        n_items = max(len(self._item_ids), 1)
        is_hit = np.zeros(len(symbols), bool)
        text_item_keys = [np.zeros(0, np.int64)]
        for table, posting_patterns, posting_items in self._tables:
            match_starts, pattern_ids = table.search(symbols)
            text_idx = np.searchsorted(text_offsets, match_starts, "right") - 1
            in_bounds = match_starts + table.length <= text_offsets[text_idx + 1]
            for offset in range(table.length):
                is_hit[match_starts[in_bounds] + offset] = True
            text_idx, pattern_ids = np.divmod(
                np.unique((text_idx * len(posting_patterns) + pattern_ids)[in_bounds]),
                len(posting_patterns),
            )
            match_idx, posting_idx = expand_ranges(
                np.searchsorted(posting_patterns, pattern_ids),
                np.searchsorted(posting_patterns, pattern_ids, "right"),
            )
            text_item_keys.append(
                text_idx[match_idx] * n_items + posting_items[posting_idx]
            )

        hits = np.flatnonzero(is_hit)
        hit_text_idx = np.searchsorted(text_offsets, hits, "right") - 1
        item_text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_keys)), n_items
        )
        return records(
            n_words=np.diff(text_offsets),
            hit_words=build_list_array(
                hit_text_idx,
                pa.array(hits - text_offsets[hit_text_idx], pa.int32()),
                len(texts),
            ),
            item_ids=build_list_array(
                item_text_idx, self._item_ids.take(item_idx), len(texts)
            ),
        )


def _iter_search_udfs(
    benchmark: DataFrame, window_words: int, pass_bytes: int
) -> Iterator[Callable[[str], Column]]:
    """Yield one search UDF per benchmark shard. A shard holds at most ``pass_bytes`` of text, or a single item."""

    def build_search_udf(
        item_ids: list[str | None], texts: list[bytes]
    ) -> Callable[[str], Column]:
        load_index = broadcast_model(
            benchmark.sparkSession, _BenchmarkIndex(item_ids, texts, window_words)
        )
        return make_text_udf(
            lambda: load_index().search,
            "n_words bigint, hit_words array<int>, item_ids array<string>",
        )

    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").cast("binary")
    )
    item_ids, texts, shard_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and shard_bytes + len(text) > pass_bytes:
            yield build_search_udf(item_ids, texts)
            item_ids, texts, shard_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        shard_bytes += len(text) + 1
    yield build_search_udf(item_ids, texts)


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, text: str, window_words: int, pass_bytes: int
) -> tuple[DataFrame, Column]:
    """Return ``docs`` with temporary columns added, and a struct column holding each row's matches."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    matches_col, digest_col, extra_matches_col = (
        unique_column_name(docs, name)
        for name in ("_found", "_digest", "_found_further")
    )
    search_udfs = _iter_search_udfs(benchmark, window_words, pass_bytes)

    def apply_search(search_udf: Callable[[str], Column]) -> DataFrame:
        return docs.select(
            "*",
            F.sha2(text, 256).alias(digest_col),
            F.explode(F.array(search_udf(text))).alias(matches_col),
        )

    searched = apply_search(next(search_udfs))
    # Each additional shard needs its own pass over the documents; only rows with hits are kept.
    shard_hits = [
        materialize(
            apply_search(search_udf)
            .filter(F.size(f"{matches_col}.hit_words") > 0)
            .select(digest_col, matches_col)
            .distinct()
        )
        for search_udf in search_udfs
    ]
    if not shard_hits:
        return searched, F.col(matches_col)
    hits_by_digest = (
        reduce(DataFrame.union, shard_hits)
        .groupBy(digest_col)
        .agg(F.collect_list(matches_col).alias(extra_matches_col))
    )
    shard_matches = F.coalesce(
        F.array_append(extra_matches_col, F.col(matches_col)), F.array(matches_col)
    )
    merged_fields = [
        F.array_distinct(F.flatten(shard_matches[name])).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    matches = F.struct(F.col(matches_col)["n_words"].alias("n_words"), *merged_fields)
    return searched.join(materialize(hits_by_digest), digest_col, "left"), matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (0-based positions), ``item_ids`` (sorted strings) and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, ASCII letters
    (case-insensitive) and non-ASCII characters. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter; every word in a matched window counts as a hit. Null texts have no words. Rows with
    the same ``item_id`` form one item, and an item with a null ID produces hits but is omitted from ``item_ids``.
    Texts are never truncated, duplicate rows are preserved, and existing columns named like the output columns are
    replaced. Empty ``docs`` produces no rows, and an empty benchmark matches nothing.

    Executors hold the tables for ``pass_bytes`` of benchmark text at a time. A larger benchmark takes
    multiple passes and produces the same result.
    """
    searched, matches = _search_documents(
        docs, benchmark, text, window_words, pass_bytes
    )
    output_cols = {
        "n_words": matches["n_words"],
        "hit_words": F.sort_array(matches["hit_words"]),
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(matches["item_ids"]))
        ),
        "contaminated": F.size(matches["hit_words"]) > 0,
    }
    return searched.select(
        *columns_except(docs, output_cols),
        *[column.alias(name) for name, column in output_cols.items()],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    searched, matches = _search_documents(
        docs, benchmark, text, window_words, pass_bytes
    )
    return searched.filter(F.size(matches["hit_words"]) == 0).select(
        *columns_except(docs)
    )
