import math
import os
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazecast.llm import packing, packing_plan, queries
from hazecast.llm.tokens import DEFAULT_VOCABULARY, WordwiseEncoder, decoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    generate_text,
    fetch_sql_rows,
    table,
)
from tests.made_up import frame


def load(name=DEFAULT_VOCABULARY):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer():
    return load()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordwiseEncoder(tokenizer)


def n_sequences(layouts):
    return sum(layout.count for layout in layouts)


def assert_gapless(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


FRAGMENTS = [
    *" \n\t\r\x1c\u00a0\u0085\u2003\u3000",
    *"aé漢—7'!<.,",
    "  ",
    "'s",
    "<|endoftext|>",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@example(["a\n\n", "b.\n\nc, d"])
@settings(max_examples=300, deadline=None)
def test_cached_word_encoder_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = load("word_bpe_49k.json")
    text = "Two  Words é"
    (ids,) = WordwiseEncoder(other_tokenizer).encode(pa.array([text]))
    assert ids.tolist() == other_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_decoder_matches_tokenizer_for_all_token_ids(name):
    reference_tokenizer = load(name)
    decode = decoder(reference_tokenizer)
    shuffled_ids = np.random.default_rng(0).permutation(
        reference_tokenizer.get_vocab_size()
    )
    for ids in [shuffled_ids[:0], *np.array_split(shuffled_ids, 500)]:
        assert decode(ids) == reference_tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_lengths_are_rounded_up_in_groups_of_equal_cardinality():
    assert packing_plan.round_up_lengths({9: 1, 8: 2, 7: 1, 5: 1, 4: 1}, 3) == {
        9: 2,
        8: 2,
        5: 2,
    }


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**10)),
    st.integers(1, 20),
)
@settings(max_examples=150, deadline=None)
def test_plan_packs_each_piece_once_within_capacity(histogram, num_groups):
    packed_counts = Counter()
    for layout in packing_plan.plan_layouts(histogram, 60, num_groups, 1 / 8):
        assert (
            layout.count > 0
            and 0
            <= layout.free
            == 60 - sum(length * n for length, n in layout.slots)
            < 60
        )
        for length, repeats in layout.slots:
            packed_counts[length] += layout.count * repeats
    assert packed_counts == histogram


@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [] if any(space >= length for space in free_space) else [30]
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    layouts = packing_plan.best_fit_decreasing([], Counter(lengths), 30)
    assert sorted(
        layout.free for layout in layouts for _ in range(layout.count)
    ) == sorted(free_space)


def test_configuration_lp_is_optimal_where_best_fit_is_not():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert n_sequences(packing_plan.best_fit_decreasing([], histogram, 100)) == 11_000
    assert n_sequences(packing_plan.plan_layouts(histogram, 100, 10, 1 / 8)) == 9_000


@pytest.mark.parametrize(
    ("shortest", "longest"), [(257, 1_400), (400, 1_000), (300, 800)]
)
def test_configuration_lp_closes_duality_gap(shortest, longest):
    lengths = Counter(
        np.random.default_rng(0).integers(shortest, longest, 15_000).tolist()
    )
    sizes, demand = np.array(
        list(packing_plan.round_up_lengths(lengths, 128).items())
    ).T
    configurations, counts = packing_plan.solve_configurations(
        sizes, demand.astype(float), 2_048
    )
    assert (configurations @ sizes <= 2_048).all() and counts.min() > -1e-3
    assert counts @ configurations == pytest.approx(demand, abs=1e-3)

    # By LP duality, dual prices scaled so that no sequence's total exceeds 1 give a lower bound.
    dual_prices = np.linalg.lstsq(configurations, np.ones(len(sizes)))[0]
    best_value = np.zeros(2_049)
    for capacity in range(sizes.min(), 2_049):
        best_value[capacity] = max(
            (best_value[capacity - sizes] + dual_prices)[sizes <= capacity].max(), 0
        )
    assert (
        counts.sum()
        <= max(dual_prices @ demand / best_value[-1], sizes @ demand / 2_048) * 1.000201
    )


def brute_force_min_sequences(lengths, free_space=()):
    """Return the minimum number of sequences by trying every placement of every piece."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    options = {
        tuple(sorted([*free_space[:i], space - first, *free_space[i + 1 :]]))
        for i, space in enumerate([*free_space, 30])
    }
    return min(
        brute_force_min_sequences(rest, option) for option in options if option[0] >= 0
    )


@given(st.lists(st.integers(1, 30), max_size=8))
@settings(deadline=None)
def test_plan_is_within_one_sequence_of_brute_force_optimum(lengths):
    assert (
        0
        <= n_sequences(packing_plan.plan_layouts(Counter(lengths), 30, 8, 1 / 8))
        - brute_force_min_sequences(lengths)
        <= 1
    )


def test_planning_does_not_hang_after_fork_as_in_spark_startup():
    script = """
import os
from hazecast.llm.packing_plan import plan_layouts
os.wait() if os.fork() else os._exit(0)
plan_layouts(dict.fromkeys(range(600, 2000), 3), 2048, 128, 1 / 4)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=120,
    )


def test_query_packs_all_tokens_into_near_minimal_sequence_count(
    spark, medium_folder, tokenizer
):
    rows = queries.packed_pieces(spark, medium_folder).collect()
    assert (
        assert_gapless(rows, 2_048)
        <= math.ceil(sum(row.length for row in rows) / 2_048) + 1
    )
    pieces = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        pieces[row.doc_id].append((row.piece, row.start, row.length, row.ids_crc32))
    for doc_id, text in fetch_sql_rows(
        medium_folder, "select doc_id, text from documents"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        stops = sorted(range(len(ids), 0, -2_048))
        spans = enumerate(zip([0, *stops], stops))
        assert pieces[doc_id] == [
            (n, start, stop - start, zlib.crc32(ids[start:stop]))
            for n, (start, stop) in spans
        ]


def test_edge_case_and_duplicate_documents_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, generate_text(1)]
    docs = table(
        spark, "documents", list(map(document, [None, *range(1, 99)], texts)) * 2
    )
    pieces = packing.split_into_pieces(docs.withColumn("piece", F.lit(9)), capacity=16)
    packed = packing.pack_pieces(
        pieces.withColumns({"offset": F.lit(-1), "_rank": F.lit(0)}), capacity=16
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert assert_gapless(rows, 16) == len(sequences)
    restored = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.offset in sequences[row.sequence_id].offsets
        sequence = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored[row.doc_id or 0].append(sequence[row.offset : row.offset + row.length])
    for doc_id, text in enumerate(texts):
        for copy in (0, 1):
            ids = np.concatenate(restored[doc_id][copy::2]).tolist()
            assert ids == [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                0,
            ]


def test_identical_pieces_are_spread_across_partitions(spark):
    packed = packing.pack_pieces(
        spark.range(800).selectExpr("7 as doc_id", "4 as length"), capacity=16
    )
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    rows = packed.withColumn("task", F.spark_partition_id()).collect()
    assert assert_gapless(rows, 16) == 200
    assert max(Counter(row.task for row in rows).values()) == 100


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            frame(spark, "length bigint", [(3,), (9,), (None,)]), capacity=8
        )
