import pickle
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.llm import collocations, queries, queries_sql
from hazecast.llm.collocations import CountingLimits
from hazecast.llm.hat_trie import HatTrie
from hazecast.llm.phrase_runs import SortedRun
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    fetch_sql_rows,
    table,
    write_tables,
)
from tests.made_up import frame

TEXT_FRAGMENTS = [
    "a",
    "A",
    "a\x01",
    "b",
    "É",
    "é",
    "😀",
    "\uffff",
    "new York city",
    "x y",
    *".,;:!?\n\x0b\x0c\r\t",
]
DOCS = [
    document(
        seed,
        " ".join(
            random.Random(seed).choices(TEXT_FRAGMENTS, [9] * 10 + [1] * 11, k=300)
        ),
        lang,
    )
    for seed, lang in enumerate(["aa", "aa", "aa", "", None, "und"] * 8)
]
DOCS += [document(None, text) for text in EDGE_CASE_TEXTS]
DOCS += [document(1, "ha " * 5_000, "bb"), document(2, "", "cc"), DOCS[0]]
SMALL_LIMITS = CountingLimits(
    slice_bytes=2_000, trie_keys=500, burst_keys=20, partition_bytes=6_000, fan_out=3
)


def reference_ngram_counts(rows, max_n):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            for start in range(len(words)):
                ends = range(start, min(start + max_n, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, " ".join(words[start:end]))
                    for end in ends
                )
    return counts


@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 1, 1, 2, 7, 2**32 - 1])] * 3))
    ),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_trie_counts_match_counter(batches, burst_keys):
    trie = HatTrie(3, burst_keys)
    for batch in batches:
        trie.add(np.array(batch, np.uint32).reshape(-1, 3).T, np.full(len(batch), 2))
    (keys, counts), expected = trie.entries(), Counter(
        key for batch in batches for key in batch * 2
    )
    assert (
        trie.size == len(counts) == len(expected)
        and dict(zip(map(tuple, keys.T), counts)) == expected
    )


def test_trie_bursts_only_on_frequent_prefixes():
    keys = np.random.default_rng(0).integers(999, size=(4, 9_999), dtype=np.uint32)
    uniform_trie = HatTrie(4, burst_keys=99)
    skewed_trie = HatTrie(4, burst_keys=99)
    uniform_trie.add(keys, np.ones(9_999, np.int64))
    keys[:2, ::3] = 5
    skewed_trie.add(keys, np.ones(9_999, np.int64))
    assert (uniform_trie.depth, skewed_trie.depth) == (1, 3)


def test_trie_stays_small_with_single_hot_key():
    trie = HatTrie(4)
    trie.add(np.ones((4, 500_000), np.uint32), np.ones(500_000, np.int64))
    assert trie.entries()[1].tolist() == [500_000] and len(pickle.dumps(trie)) < 2_000


def test_packed_runs_merge_in_sorted_order_with_large_vocabulary():
    vocabulary = pa.array(
        [str(word_id).encode() for word_id in range(70_000)], pa.large_binary()
    )
    ids = (
        np.random.default_rng(0)
        .choice([3, 20, 69_999, 100], (5, 3_000))
        .astype(np.uint32)
    )
    packed_runs = [
        SortedRun.of(vocabulary, half, np.ones(1_500, np.int64)).packed()
        for half in np.hsplit(ids, 2)
    ]
    merged = SortedRun.merged(
        pa.table(list(map(list, zip(*packed_runs))), ["words", "ids", "counts"])
    )
    expected = Counter(
        tuple(str(word_id).encode() for word_id in ngram) for ngram in ids.T
    )
    assert [(merged[i], count) for i, count in enumerate(merged.counts)] == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    ("longest", "min_count", "limits"),
    [(4, 1, CountingLimits()), (4, 5, SMALL_LIMITS), (2, 90, SMALL_LIMITS)],
)
def test_counts_are_exact_with_bursts_spills_and_multi_pass_merges(
    spark, longest, min_count, limits
):
    docs_df = table(spark, "documents", DOCS).withColumns(
        {name: F.lit(1) for name in ("count", "phrase", "first")}
    )
    counts = reference_ngram_counts(DOCS, longest)
    expected = [
        (lang, phrase, count)
        for (lang, phrase), count in counts.items()
        if count >= min_count or not phrase
    ]
    assert_same_rows(
        collocations.count_phrases(
            docs_df, longest=longest, min_count=min_count, limits=limits
        ),
        expected,
    )


@given(
    st.lists(st.text("aAbé  \t.\n", max_size=60), max_size=4),
    st.integers(1, 30),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=300)
def test_ngrams_spanning_chunk_boundaries_are_counted_once(texts, chunk_size, max_n):
    actual = Counter()
    for chunk in collocations._iter_text_chunks(
        pa.array(texts, pa.string()), chunk_size, max_n
    ):
        trie = collocations._LanguageTrie(max_n, 20)
        trie.add(*chunk)
        for batch in trie.spill().prefix_counts(1) if trie.size else ():
            actual.update(
                {("aa", row["phrase"]): row["count"] for row in batch.to_pylist()}
            )
    assert actual == reference_ngram_counts([(0, text, "aa") for text in texts], max_n)


def test_peak_memory_is_bounded_for_long_unpunctuated_text():
    texts = pa.array(["a b c d e " * 1_000_000])
    trie = collocations._LanguageTrie(4, 20)
    tracemalloc.start()
    for chunk in collocations._iter_text_chunks(texts, 50_000, 4):
        trie.add(*chunk)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert trie.spill().counts.sum() == 5_000_000 and peak_bytes < 3 * texts.nbytes


def test_frequent_prefix_is_split_across_partitions(spark):
    texts_df = spark.range(4_000).selectExpr(
        "'aa' AS lang", "concat('start of the ', id, ' end') AS text"
    )
    boundaries = (
        collocations._partitions(texts_df, 4, 2_000).borders["words"].to_pylist()
    )
    assert (
        len({tuple(words) for words in boundaries if words[:2] == [b"of", b"the"]}) > 5
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 4 * 10**18
    counts = {
        "": 2 * large_count,
        "a": 2 * large_count,
        "b": 2 * large_count,
        "c": 2 * large_count - 1,
        "a b": large_count,
        "b c": large_count + 1,
    }
    counts["a b c"] = large_count // 5 * 4
    counts_df = frame(
        spark,
        "lang string, phrase string, count bigint",
        [("aa", *entry) for entry in counts.items()],
    )
    expected = [
        (
            "aa",
            1,
            "a b c",
            counts["a b c"],
            2 * large_count,
            large_count + 1,
            2 * large_count,
            533_333,
        ),
        (
            "aa",
            2,
            "b c",
            large_count + 1,
            2 * large_count,
            2 * large_count - 1,
            2 * large_count,
            500_000,
        ),
    ]
    assert_same_rows(
        collocations.top_collocations(collocations.score_phrases(counts_df)), expected
    )


def test_best_collocations_matches_sql_on_edge_cases(spark, tmp_path, either_plan):
    data_dir = write_tables(tmp_path, {"documents": DOCS})
    expected = fetch_sql_rows(data_dir, queries_sql.BEST_COLLOCATIONS_SQL)
    assert len(expected) > 50
    assert_same_rows(queries.best_collocations(spark, data_dir), expected)


def test_best_collocations_matches_sql(spark, large_folder):
    expected = fetch_sql_rows(large_folder, queries_sql.BEST_COLLOCATIONS_SQL)
    assert max(rank for _, rank, *_ in expected) == 2_000
    assert_same_rows(queries.best_collocations(spark, large_folder), expected)
