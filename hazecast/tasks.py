"""Helpers for running Python on the executors, used for all logic that Spark SQL cannot express.

Each input row should be a coarse unit of work, such as a file or a thousand sequences, so that the
per-row Python call overhead is negligible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_BATCH_BYTES = 16 * 1024 * 1024


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    reads: Sequence[str],
    keeps: Sequence[str],
    adds: str,
) -> DataFrame:
    """Call ``func`` on the ``reads`` columns of each row, passing arrays as NumPy arrays.

    Each yielded tuple becomes an output row: the ``keeps`` columns followed by the fields of the DDL schema ``adds``.
    """

    def apply_per_row(rows: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        return (
            (row_index, result)
            for row_index, values in enumerate(rows)
            for result in func(*values)
        )

    return flat_map_batches(df, apply_per_row, reads, keeps, adds)


def flat_map_batches(
    df: DataFrame,
    func: Callable[[Iterable[tuple]], Iterable[tuple[int, tuple]]],
    reads: Sequence[str],
    keeps: Sequence[str],
    adds: str,
) -> DataFrame:
    """Like :func:`flat_map_rows`, but ``func`` takes a batch of rows and yields ``(row_index, result)`` pairs."""
    reads, keeps = list(reads), list(keeps)
    added_schema = StructType.fromDDL(adds)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    output_names = keeps + added_schema.names

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_columns = [batch.column(name).take(row_indices) for name in keeps]
        added_columns = [
            pa.array(values, type=dtype)
            for values, dtype in zip(zip(*results), arrow_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_columns + added_columns, names=output_names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_bytes = [], [], 0
            for row_index, result in func(
                zip(*[_cells(batch.column(name)) for name in reads])
            ):
                row_indices.append(row_index)
                results.append(result)
                buffered_bytes += sum(map(_estimate_bytes, result))
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_output_batch(batch, row_indices, results)
                    row_indices, results, buffered_bytes = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    input_df = df.select(*dict.fromkeys(keeps + reads))
    return input_df.mapInArrow(
        process_partition,
        StructType([input_df.schema[name] for name in keeps] + added_schema.fields),
    )


def iter_row_dicts(table: pa.Table) -> Iterator[dict[str, Any]]:
    """Yield each row as a dict keyed by column name, with arrays converted to NumPy arrays."""
    for batch in table.to_batches():
        yield from (
            dict(zip(batch.column_names, values))
            for values in zip(*map(_cells, batch.columns))
        )


def _cells(column: pa.Array) -> Sequence[Any]:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    if pa.types.is_list(column.type.value_type):
        return [_cells(cell.values) if cell.is_valid else None for cell in column]
    return [
        cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else None
        for cell in column
    ]


def _estimate_bytes(cell: Any) -> int:
    if isinstance(cell, np.ndarray):
        return cell.nbytes
    if isinstance(cell, (bytes, str)):
        return len(cell) + 8
    if isinstance(cell, list) and cell:
        return len(cell) * _estimate_bytes(cell[len(cell) // 2])
    return 8
