import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazecast.llm import line_dedup, queries, queries_sql
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    fetch_sql_rows,
    table,
    write_tables,
)

LINES = [
    "Menu",
    " menu\t",
    "MENU\r",
    "",
    " \x0b",
    "É",
    "é",
    "\u00a0menu",
    "ab",
    *map(str, range(60)),
]
TEXTS = [
    "\n".join(random.Random(seed).choices(LINES, k=seed % 9) + ["Notice"] * (seed % 3))
    for seed in range(150)
]
DOCS = [
    document(i, text)
    for i, text in enumerate([*TEXTS, *EDGE_CASE_TEXTS, "Notice\nown\n" * 5_000])
]
DOCS += [document(None, "Notice\nno id"), *[document(500, "in one document")] * 12]


def reference_dedup_lines(rows, min_documents, min_length, keep_first):
    positions_by_line = defaultdict(list)
    documents = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0])
    )
    for doc_index, (_, text) in enumerate(documents):
        for line_index, line in enumerate((text or "").split("\n")):
            key = line.encode().strip().lower().decode()
            positions_by_line[key] += [(doc_index, line_index)] * (
                len(key) >= min_length
            )
    common = [
        positions
        for positions in positions_by_line.values()
        if len({i for i, _ in positions}) >= min_documents
    ]
    dropped = {position for positions in common for position in positions[keep_first:]}
    for doc_id, text, *_ in rows:
        doc_index, lines = documents.index((doc_id, text)), (text or "").split("\n")
        kept_lines = [
            line
            for line_index, line in enumerate(lines)
            if (doc_index, line_index) not in dropped
        ]
        yield doc_id, text if kept_lines == lines else "\n".join(kept_lines), len(
            lines
        ), len(lines) - len(kept_lines)


@pytest.mark.parametrize("lines_per_range", [200, 1_000_000])
@pytest.mark.parametrize("rule", [(10, 1, False), (1, 2, True)])
def test_matches_reference_regardless_of_range_partition_size(
    spark, rule, lines_per_range
):
    colliding_cols = {
        name: F.lit(7) for name in ("document", "keep", "N_Lines", "_bitmap", "a.b")
    }
    options = dict(
        zip(("min_documents", "min_length", "keep_first"), rule),
        lines_per_range=lines_per_range,
    )
    cleaned = line_dedup.drop_common_lines(
        table(spark, "documents", DOCS).withColumns(colliding_cols), **options
    )
    assert cleaned.columns[5:] == [
        "document",
        "keep",
        "_bitmap",
        "a.b",
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_dedup_lines(DOCS, *rule),
    )


def test_bitmaps_are_run_length_encoded_and_skip_modified_texts(spark):
    docs = table(
        spark,
        "documents",
        [document(1, "a\nb\nX\nx\nc\nx"), document(1, "x"), document(2, None)],
    )
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_documents=2)
    expected = [(1, 6, 3, [(0, 2), (4, 1)]), (1, 1, 1, []), (2, 1, 0, [(0, 1)])]
    assert_same_rows(
        bitmaps.select("document.id", "n_lines", "n_dropped", "keep"), expected
    )
    result = line_dedup.apply_bitmaps(
        table(spark, "documents", [document(1, "x"), document(2, "x\nnew")]), bitmaps
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_dropped"), [(1, "", 1), (2, "x\nnew", None)]
    )


@pytest.mark.parametrize("doc_id", [7_000, None])
def test_heavily_duplicated_document_is_spread_across_partitions(
    spark, every_key_is_large, doc_id
):
    rows = DOCS[:150] + [document(doc_id, "Notice\nrepeated")] * 3_000
    docs = table(spark, "documents", rows).repartition(24)
    docs = docs.withColumns(
        {name: F.lit(7) for name in ("_document", "_Share", "n_rows", "a.b")}
    )
    cleaned = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs), repeats_per_task=100
    )
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_dedup_lines(rows, 10, 1, False),
    )
    partition_counts = cleaned.groupBy(F.spark_partition_id()).agg(
        F.count("n_dropped").alias("n")
    )
    assert partition_counts.agg(F.max("n")).first()[0] < 1_500
    assert "SortMergeJoin" in get_executed_plan(cleaned) and not re.search(
        "Python|Pandas", get_executed_plan(cleaned)
    )


def test_query_matches_sql_on_edge_cases(spark, tmp_path):
    folder = write_tables(tmp_path, {"documents": DOCS})
    assert_same_rows(
        queries.common_line_removal(spark, folder),
        fetch_sql_rows(folder, queries_sql.COMMON_LINE_REMOVAL_SQL),
    )


def test_query_matches_sql_without_python_udfs(spark, medium_folder, monkeypatch):
    plans, materialize = [], line_dedup.materialize
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    result = queries.common_line_removal(spark, medium_folder)
    assert_same_rows(
        result, fetch_sql_rows(medium_folder, queries_sql.COMMON_LINE_REMOVAL_SQL)
    )
    plans = "".join([*plans, get_executed_plan(result)])
    assert "rangepartitioning(high" in plans and not re.search(
        "Python|Arrow|Pandas|RDD", plans
    )
