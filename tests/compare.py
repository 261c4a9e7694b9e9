"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from hazecast.sources.tables import SCHEMAS


def close(left, right, tolerance: float = 1e-9) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right


def _sort_rows(rows: list[tuple], approx_indices: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) for i, value in enumerate(row) if i not in approx_indices
        ]
        return exact_key, [
            f"{row[i]:.6f}" if isinstance(row[i], (int, float)) else ""
            for i in sorted(approx_indices)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual_rows, expected_rows = (
        [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]
        for rows in (actual, expected)
    )
    approx_indices = {
        i
        for row in actual_rows + expected_rows
        for i, value in enumerate(row)
        if isinstance(value, (float, list))
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual_rows, approx_indices),
        _sort_rows(expected_rows, approx_indices),
    ):
        assert close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def snapshot_files(directory: Path) -> dict[str, bytes]:
    """Map each file's relative path to its content. Spark generates unique file names, so rewrites are detectable."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows its scan decodes. The plan must have no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
    return shuffles


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
