"""Collocation mining: find phrases whose parts occur together far more often than separately.

Each word starts a sliding window over the next few words of its clause, and a phrase's count is the total count of
the windows it is a prefix of. Tasks count windows in a HAT-trie with one subtree per language. When the trie is full,
the largest subtree is spilled as a sorted run and split at the range partition boundaries; each partition then merges
its runs. The boundaries are quantiles of the windows, so a heavily skewed prefix is spread across many partitions.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.batches import to_utf8_bytes, broadcast_model, iter_slices
from hazecast.llm.columns import ascii_lower, sanitize_text
from hazecast.llm.hat_trie import BURST_THRESHOLD, HatTrie
from hazecast.llm.phrase_runs import PACKED_RUN_SCHEMA, SortedRun, Window
from hazecast.llm.ranks import with_rank
from hazecast.operators.skew import skew_aware_join, top_n_per_group, salted_join
from hazecast.session import materialize, get_shuffle_partitions

UNDETERMINED_LANG = "und"

_STOPS, _BLANKS = ".,;:!?\n\x0b\x0c\r", " \t"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + _STOPS + _BLANKS).encode(),
    (string.ascii_lowercase + "\n" * len(_STOPS) + " " * len(_BLANKS)).encode(),
)
_BYTES_PER_WINDOW = 32
_SAMPLES_PER_PARTITION = 64
_SAMPLE_BYTES = 96
# Cap on broadcast boundaries, each about the size of a sample. Above it, partitions grow but counts are unaffected.
_MAX_BOUNDARIES = 1 << 20
_RUN_SCHEMA = f"partition int, lang string, {PACKED_RUN_SCHEMA}"


@dataclass(frozen=True)
class CountingLimits:
    """Memory limits for the counting tasks. None of them affects the resulting counts.

    A trie ingests about ``slice_bytes`` at a time, even within one long text, and spills above ``trie_keys`` windows.
    Each partition merges the windows of about ``partition_bytes`` of text. A run is split into at most ``fan_out``
    pieces per round, so higher partition counts take additional merge rounds, which keeps the runs long.
    """

    slice_bytes: int = 3 << 20
    trie_keys: int = 1_500_000
    burst_keys: int = BURST_THRESHOLD
    partition_bytes: int = 8 << 20
    fan_out: int = 1_024

    def __post_init__(self) -> None:
        if (
            min(
                self.slice_bytes,
                self.trie_keys,
                self.burst_keys,
                self.partition_bytes,
                self.fan_out - 1,
            )
            < 1
        ):
            raise ValueError("all limits must be positive, and fan_out at least 2")


DEFAULT_LIMITS = CountingLimits()


def _iter_text_chunks(
    texts: pa.Array, chunk_bytes: int, longest: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Normalize the texts, split them between words about every ``chunk_bytes``, and yield ``(chunk, owned_bytes)``.

    Bytes past ``owned_bytes`` overlap the next chunk and hold the words needed to complete the last windows.
    Every chunk starts and ends with a space or a clause delimiter.
    """
    data = b"\n".join([b"", *to_utf8_bytes(texts), b""]).translate(_NORMALIZATION_TABLE)
    chunk_end_pattern = re.compile(
        rb"([^ \n]*(?: +(?= ))?)(?: ++[^ \n]+){0,%d}" % (longest - 1)
    )
    start = 0
    last = len(data) - 1
    step = math.ceil(len(data) / max(round(len(data) / chunk_bytes), 1))
    while start < last:
        match = chunk_end_pattern.match(data, min(start + step, last))
        yield np.frombuffer(data, np.uint8)[start : match.end() + 1], match.end(
            1
        ) - start
        start = match.end(1)


class _LanguageTrie:
    """Window counts for one language. Word IDs are assigned in first-seen order, with 0 reserved for the empty word."""

    def __init__(self, longest: int, burst_keys: int) -> None:
        self.trie = HatTrie(longest, burst_keys)
        self._longest = longest
        self._words = pa.array([b""], pa.large_binary())

    @property
    def size(self) -> int:
        """The number of stored windows, or the vocabulary's memory use in window equivalents if that is larger."""
        return self.trie.size and max(
            self.trie.size, self._words.nbytes // _BYTES_PER_WINDOW
        )

    def add(self, chunk: np.ndarray, owned_bytes: int) -> None:
        """Count the windows that start within the first ``owned_bytes`` of a chunk."""
        is_delimiter = chunk == ord("\n")
        is_word_byte = ~is_delimiter & (chunk != ord(" "))
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_bounds[::2]
        n_words = len(word_bounds) // 2
        buffers = [
            None,
            pa.py_buffer(np.r_[0, np.cumsum(word_bounds[1::2] - starts)]),
            pa.py_buffer(chunk[is_word_byte]),
        ]
        all_words = pa.concat_arrays(
            [self._words, pa.Array.from_buffers(self._words.type, n_words, buffers)]
        )
        encoded = all_words.dictionary_encode()

        windows = np.zeros((self._longest, n_words), np.uint32)
        windows[0], self._words = (
            encoded.indices[len(self._words) :],
            encoded.dictionary,
        )
        continues_clause = np.ones(n_words + 1, bool)
        continues_clause[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = False
        for prev_ids, next_ids in zip(windows, windows[1:]):
            next_ids[:-1] = prev_ids[1:] * continues_clause[1:-1]
        n_owned = np.searchsorted(starts, owned_bytes)
        self.trie.add(windows[:, :n_owned], np.ones(n_owned, np.int64))

    def spill(self) -> SortedRun:
        return SortedRun.of(self._words, *self.trie.entries())


@dataclass(frozen=True)
class _RangePartitioner:
    """Range partitioner on ``(lang, window)``. Partition ``n + 1`` starts at row ``n`` of the sorted ``borders``."""

    borders: pa.RecordBatch

    def _start(self, partition: int) -> tuple[str, Window]:
        lang, words = (column[partition - 1].as_py() for column in self.borders.columns)
        return lang, tuple(words)

    def deal(self, lang: str, run: SortedRun, stride: int) -> pa.RecordBatch:
        """Split a run across groups of ``stride`` partitions, keying each piece by its group's first partition."""
        group_starts = range(stride, len(self.borders) + 1, stride)
        low, high = (
            bisect_right(group_starts, (lang, run[index]), key=self._start)
            for index in (0, len(run) - 1)
        )
        pieces = enumerate(
            run.split(
                [self._start(partition)[1] for partition in group_starts[low:high]]
            ),
            low,
        )
        partitions, *columns = zip(
            *[
                (group * stride, lang, *piece.packed())
                for group, piece in pieces
                if len(piece)
            ]
        )
        names = ["partition", "lang", "words", "ids", "counts"]
        return pa.record_batch([np.int32(partitions), *map(list, columns)], names)


def _partitions(
    texts: DataFrame, longest: int, partition_bytes: int
) -> _RangePartitioner:
    """Build a range partitioner by sampling windows at regular byte offsets. This affects only load balancing."""
    step = max(partition_bytes // _SAMPLES_PER_PARTITION, 1)
    sampled_texts = texts.withColumn(
        "first", F.pmod(F.xxhash64("text"), F.lit(step))
    ).filter("first < octet_length(text)")
    offset_expr = f"explode(sequence(first, octet_length(text) - 1, {step})) AS at"
    offsets = sampled_texts.selectExpr("lang", "binary(text) AS text", offset_expr)
    snippet = ascii_lower(
        sanitize_text(F.expr(f"string(substring(text, int(at) + 1, {_SAMPLE_BYTES}))"))
    )
    clause = F.regexp_extract(snippet, f"[{_BLANKS}{_STOPS}]+([^{_STOPS}]*)", 1)
    words = F.slice(F.split(clause, f"[{_BLANKS}]+"), 1, longest).cast("array<binary>")
    samples = materialize(
        offsets.select("lang", words.alias("words"), F.xxhash64(snippet).alias("tie"))
    )

    interval = max(_SAMPLES_PER_PARTITION, math.ceil(samples.count() / _MAX_BOUNDARIES))
    ranked = with_rank(
        samples,
        F.struct("lang", "words", "tie"),
        get_shuffle_partitions(texts.sparkSession),
        "rank",
    )
    bounds = (
        ranked.filter(f"(rank + 1) % {interval} = 0")
        .toArrow()
        .sort_by("rank")
        .select(["lang", "words"])
    )
    return _RangePartitioner(
        pa.record_batch(
            [column.combine_chunks() for column in bounds.columns], bounds.column_names
        )
    )


def count_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = 4,
    min_count: int = 30,
    limits: CountingLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``(lang, phrase, count)`` for phrases of up to ``longest`` words that occur at least ``min_count`` times.

    The empty phrase holds the language's total word count. A-Z is lowercased, and texts are split into clauses at
    ``.,;:!?`` and line breaks, then into words at spaces and tabs. Overlapping occurrences and duplicate rows are
    all counted. Null texts are treated as empty and null languages as ``und``. Texts are never truncated, other
    columns are ignored, and input without any words produces no rows.
    """
    if longest < 1:
        raise ValueError("longest must be at least 1")
    language = sanitize_text(
        F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED_LANG))
    )
    texts = docs.select(language.alias("lang"), sanitize_text(text).alias("text"))
    partitioner = _partitions(texts, longest, limits.partition_bytes)
    n_partitions = len(partitioner.borders) + 1
    load_partitioner = broadcast_model(docs.sparkSession, partitioner)
    strides = [1]
    while strides[0] * limits.fan_out < n_partitions:
        strides.insert(0, strides[0] * limits.fan_out)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtrees = defaultdict(lambda: _LanguageTrie(longest, limits.burst_keys))
        partition_run = load_partitioner().deal

        def spill_to_limit(max_keys: int) -> Iterator[pa.RecordBatch]:
            while sum(subtree.size for subtree in subtrees.values()) > max_keys:
                largest_lang = max(
                    subtrees, key=lambda lang_code: subtrees[lang_code].size
                )
                yield partition_run(
                    largest_lang, subtrees.pop(largest_lang).spill(), strides[0]
                )

        for batch in batches:
            for lang_code in batch["lang"].unique():
                for text_slice in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang_code)),
                    limits.slice_bytes,
                ):
                    for chunk in _iter_text_chunks(
                        text_slice, limits.slice_bytes, longest
                    ):
                        subtrees[lang_code.as_py()].add(*chunk)
                        yield from spill_to_limit(limits.trie_keys)
        yield from spill_to_limit(0)

    def apply_per_partition(runs: DataFrame, func, schema: str) -> DataFrame:
        return (
            runs.repartitionById(n_partitions, "partition")
            .groupBy("partition", "lang")
            .applyInArrow(func, schema)
        )

    def repartition_runs(runs: DataFrame, stride: int, next_stride: int) -> DataFrame:
        def merge_and_split(table: pa.Table) -> pa.Table:
            return pa.table(
                load_partitioner().deal(
                    table["lang"][0].as_py(), SortedRun.merged(table), next_stride
                )
            )

        salted_partition = F.expr(
            f"partition + pmod(hash(words, ids), least({stride}, {n_partitions} - partition))"
        )
        return apply_per_partition(
            runs.withColumn("partition", salted_partition), merge_and_split, _RUN_SCHEMA
        )

    def merge_and_sum(table: pa.Table) -> pa.Table:
        prefix_counts = pa.Table.from_batches(
            SortedRun.merged(table).prefix_counts(min_count)
        )
        return prefix_counts.add_column(
            0, "lang", pa.repeat(table["lang"][0], len(prefix_counts))
        )

    runs = texts.mapInArrow(count_windows, _RUN_SCHEMA)
    for stride, next_stride in zip(strides, strides[1:]):
        runs = repartition_runs(runs, stride, next_stride)
    partial_counts = apply_per_partition(
        runs, merge_and_sum, "lang string, phrase string, count bigint"
    )
    totals = partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return totals.filter((F.col("count") >= min_count) | (F.col("phrase") == ""))


def score_phrases(counts: DataFrame, subsumed_percent: int = 80) -> DataFrame:
    """Return ``(lang, phrase, a, l, r, n, score)`` for the multi-word phrases from :func:`count_phrases`.

    ``a`` is the phrase's count and ``n`` is the language's word count. ``score`` is the minimum Dice coefficient over
    all two-way splits of the phrase, in millionths and rounded down. Ties go to the earlier split, and ``l`` and ``r``
    are the counts of its left and right parts. A phrase is dropped if a longer phrase containing it has at least
    ``subsumed_percent`` percent of its count.
    """
    counts = materialize(counts)
    tokenized = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    candidates = tokenized.filter("size(words) > 1")

    def with_part_count(df: DataFrame, part_expr: str, output_col: str) -> DataFrame:
        parts = df.selectExpr(
            "* EXCEPT (phrase)", "phrase AS whole", f"{part_expr} AS phrase"
        )
        joined = salted_join(
            materialize(parts), counts.hint("merge"), ["lang", "phrase"]
        ).drop("phrase")
        return joined.withColumnsRenamed({"whole": "phrase", "count": output_col})

    spans = candidates.selectExpr(
        "*", "explode(sequence(2, size(words))) AS length"
    ).filter("length < size(words)")
    spans = spans.selectExpr(
        "*", "explode(sequence(1, size(words) - length + 1)) AS start"
    )
    subphrase = F.expr("array_join(slice(words, start, length), ' ') AS phrase")
    superphrase_counts = spans.groupBy("lang", subphrase).agg(F.max("a").alias("host"))
    not_subsumed = (
        f"host IS NULL OR 100 * host::decimal(19) < {subsumed_percent} * a::decimal(19)"
    )
    filtered = materialize(
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("host")
    )

    splits = filtered.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
    splits = with_part_count(splits, "array_join(slice(words, 1, k), ' ')", "l")
    splits = with_part_count(
        splits, "array_join(slice(words, k + 1, size(words)), ' ')", "r"
    )
    score_expr = "2000000 * a::decimal(19) DIV (l::decimal(19) + r) AS score"
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({score_expr}, k, l, r)) AS cut")
    )
    lang_totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    scored = skew_aware_join(materialize(min_scores), lang_totals, ["lang"])
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(scored: DataFrame, top_n: int = 2_000) -> DataFrame:
    """Return the ``top_n`` rows of :func:`score_phrases` per language, with a 1-based ``rank``.

    Rows are ordered by descending score, then descending count, then phrase in byte order.
    """
    ranked = top_n_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top_n, "rank"
    )
    return ranked.selectExpr("lang", "rank + 1 AS rank", "* EXCEPT (lang, rank)")
