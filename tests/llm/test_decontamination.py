import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.llm import queries, queries_sql
from hazecast.llm.decontamination import (
    PatternTable,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    generate_text,
    fetch_sql_rows,
    table,
    write_tables,
)

TWELVE_WORD_TEXT = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (2, TWELVE_WORD_TEXT),
    (10, TWELVE_WORD_TEXT),
    (2, TWELVE_WORD_TEXT),
    (3, "Grün ist's"),
    (4, "solo"),
    (None, "no id"),
    (5, "?!"),
    (6, None),
]
EXPECTED_MATCHES = {
    "x B, c-d E f g h i j k! y": (12, list(range(1, 11)), ["10", "2"]),
    "a b c d e f g h i": (9, [], []),
    "j k l": (3, [], []),
    "grün IST s solo GRÜN ist s": (7, [0, 1, 2, 3], ["3", "4"]),
    "has no id": (3, [1, 2], []),
    f"{TWELVE_WORD_TEXT} solo {TWELVE_WORD_TEXT}": (
        25,
        list(range(25)),
        ["10", "2", "4"],
    ),
    "": (0, [], []),
    None: (0, [], []),
}


@given(
    st.integers(1, 10), st.integers(2, 6), st.integers(0, 700), st.integers(0, 1_000)
)
@settings(max_examples=60, deadline=None)
def test_pattern_search_matches_brute_force(
    pattern_length, alphabet_size, extra_length, seed
):
    rng = np.random.default_rng(seed)
    symbols = rng.integers(0, alphabet_size, extra_length + pattern_length).astype(
        np.uint32
    )
    windows = np.lib.stride_tricks.sliding_window_view(symbols, pattern_length)
    patterns = np.unique(windows[rng.integers(0, len(windows), 8)], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    pattern_table = PatternTable(
        patterns.ravel(), pattern_length * np.arange(len(patterns)), pattern_length
    )
    assert sorted(zip(*pattern_table.search(symbols))) == sorted(map(tuple, expected))


def test_shifts_skip_suffix_only_matches():
    symbols = np.tile(np.array([0] * 17 + [8, 9, 10], np.uint32), 1_000)
    assert (
        len(
            PatternTable(
                np.arange(1, 11, dtype=np.uint32), np.array([0]), 10
            ).candidates(symbols)
        )
        < 500
    )


@pytest.mark.parametrize("pass_bytes", [1 << 20, 40])
def test_single_and_multi_pass_results_match(spark, pass_bytes):
    extra_columns = {"n_words": F.lit("old"), "_found": F.lit(1), "_digest": F.lit(2)}
    docs_df = table(
        spark, "documents", [document(None, text) for text in EXPECTED_MATCHES] * 2
    ).withColumns(extra_columns)
    benchmark_df = table(spark, "benchmark", BENCHMARK_ITEMS)
    contamination_df = find_contamination(docs_df, benchmark_df, pass_bytes=pass_bytes)
    assert_same_rows(
        contamination_df.select(
            "text", "_found", "n_words", "hit_words", "item_ids", "contaminated"
        ),
        [
            (text, 1, *expected, bool(expected[1]))
            for text, expected in EXPECTED_MATCHES.items()
        ]
        * 2,
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, pass_bytes=pass_bytes)
    assert_same_rows(
        clean_df,
        [
            (*document(None, text), "old", 1, 2)
            for text in EXPECTED_MATCHES
            if not EXPECTED_MATCHES[text][1]
        ]
        * 2,
    )


def test_benchmark_overlap_matches_sql_on_edge_cases_and_long_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EXPECTED_MATCHES,
        f"{generate_text(0, 200_000)} {TWELVE_WORD_TEXT}",
    ]
    tables = {
        "documents": list(map(document, range(99), texts)),
        "benchmark": [*BENCHMARK_ITEMS, (7, "漢字 😀"), (8, "nul and")],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir),
        fetch_sql_rows(data_dir, queries_sql.BENCHMARK_OVERLAP_SQL),
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = table(spark, "documents", [document(1, TWELVE_WORD_TEXT)])
    assert drop_contaminated(docs_df, table(spark, "benchmark", [])).count() == 1


def test_benchmark_overlap_matches_sql_without_shuffle(spark, medium_folder):
    overlap_df = queries.benchmark_overlap(spark, medium_folder)
    assert overlap_df.filter(
        "contaminated"
    ).count() and "Exchange" not in get_executed_plan(overlap_df)
    assert_same_rows(
        overlap_df, fetch_sql_rows(medium_folder, queries_sql.BENCHMARK_OVERLAP_SQL)
    )
