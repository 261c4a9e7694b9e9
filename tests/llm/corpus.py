"""Small corpus tables for tests. All texts, addresses and conversations are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
SYLLABLES = {
    "aa": "ka to mi ra ne su lo pe".split(),
    "bb": "zür wög ych brä dsch ß quö fj".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12 345 !?",
    "Ünï CÖDE İ ẞ \u00a0 nbsp\u2003em\u0085next 漢字 😀 e\u0301",
    "nul\x00 and\x1c control\x7f",
    "it's  two   spaces \n\n and <|endoftext|>  <|endoftext|>x ",
    "x" * 30_000,
]


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of random words built from the syllables of ``lang``."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all six tables as Parquet and return the directory. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return, for each node in ``range(num_nodes)``, the smallest node ID in its connected component."""
    roots = list(range(num_nodes))
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if roots[src] != roots[dst]:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
                changed = True
    return roots
