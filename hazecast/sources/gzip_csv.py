"""Reader for sensor files: gzip CSV whose header varies from file to file.

Spark's CSV source picks the codec by file extension, binds columns by position, and keeps partial data
from truncated files. Here each file is validated and accepted or rejected as a whole, and many files
are parsed in one batch. Tasks emit only the requested columns, and Spark casts the values.

A large file is decompressed in chunks, so its records are emitted before the whole file has been validated.
They carry a file ID in the ``ticket`` column, which an anti join uses to drop them if validation later fails.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hazecast.functions.numbers import parse_decimal
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize
from hazecast.sources.csv_text import split_records, normalize_csv, iter_record_chunks
from hazecast.sources.file_tree import Opener

TEXT_COLUMNS = ("site", "datetime", "parameter", "units", "remark")
REQUIRED_COLUMNS = ("datetime", "parameter", "value")

_VERDICT = "status string, reason string, header array<string>, n_records bigint, n_short bigint"
_NO_HEADER = "there is no header"
_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
_TEXT_AT_ONCE = 4 << 20
# Maximum number of records per part (one output row).
_PART_RECORDS = 10_000

# (status, failure reason or None if the status is "ok", decompressed text)
DecompressedFile = tuple[str, str | None, bytes]


def _validate_csv(text: bytes) -> DecompressedFile:
    try:
        return "ok", None, normalize_csv(text)
    except ValueError as exc:
        return "bad_csv", str(exc), b""


def _decompress_small_file(content: bytes) -> DecompressedFile | None:
    """Decompress and validate a file, or return None if it is large enough to need streaming."""
    if not content:
        return "bad_gzip", "the file is empty", b""
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            text = stream.read(_TEXT_AT_ONCE)
    except _GZIP_ERRORS as exc:
        return "bad_gzip", str(exc), b""
    return _validate_csv(text) if len(text) < _TEXT_AT_ONCE else None


def _batch_small_files(
    contents: Iterable[bytes | str],
) -> Iterator[list[DecompressedFile] | bytes | str]:
    """Yield consecutive small files in decompressed batches, and each large file unchanged as bytes or a path."""
    batch, batch_bytes = [], 0
    for content in contents:
        if small_file := not isinstance(content, str) and _decompress_small_file(
            content
        ):
            batch.append(small_file)
            batch_bytes += len(small_file[2])
        if batch and (not small_file or batch_bytes >= _TEXT_AT_ONCE):
            yield batch
            batch, batch_bytes = [], 0
        if not small_file:
            yield content
    if batch:
        yield batch


class _CsvFileBatch:
    """Validation results for a batch of files, and the parsed records of the valid ones."""

    def __init__(self, files: Sequence[DecompressedFile]):
        statuses, reasons, texts = map(list, zip(*files))
        self._records, file_offsets = split_records(texts)
        self._first = file_offsets[:-1]
        n_lines = np.diff(file_offsets)
        self._starts = self._records.offsets.to_numpy()
        self._widths = np.diff(self._starts)
        file_indices = np.repeat(np.arange(len(files)), n_lines)
        header_widths = self._widths[self._first[file_indices]]

        errors = dict.fromkeys(np.flatnonzero(n_lines == 0), _NO_HEADER)
        wide_lines = np.flatnonzero(self._widths > header_widths)
        for line_index in wide_lines[
            np.unique(file_indices[wide_lines], return_index=True)[1]
        ]:
            detail = f"record {line_index - self._first[file_indices[line_index]]} has {self._widths[line_index]} fields"
            errors[file_indices[line_index]] = (
                f"{detail}, but the header has {header_widths[line_index]}"
            )
        for file_index, error in errors.items():
            if statuses[file_index] == "ok":
                statuses[file_index], reasons[file_index] = "bad_csv", error

        is_invalid = np.array(statuses) != "ok"
        self._n_records = np.where(is_invalid, 0, n_lines - 1)
        self._headers = self._records.take(pa.array(self._first, mask=is_invalid))
        n_short = np.bincount(
            file_indices[self._widths < header_widths], minlength=len(files)
        )
        counts = [
            pa.array(count, mask=is_invalid) for count in (self._n_records, n_short)
        ]
        self.verdicts = [
            pa.array(statuses),
            pa.array(reasons, pa.string()),
            self._headers,
            *counts,
        ]

    def _column(
        self, name: str, file_indices: np.ndarray, line_indices: np.ndarray
    ) -> pa.Array:
        header_names = self._headers.flatten()
        header_file_indices = self._headers.value_parent_indices().to_numpy()
        matches = np.flatnonzero(pc.equal(header_names, name))
        matched_files, first_matches = np.unique(
            header_file_indices[matches], return_index=True
        )
        position_by_file = np.full(len(self._headers), np.iinfo(np.int32).max)
        position_by_file[matched_files] = matches[first_matches] - np.searchsorted(
            header_file_indices, matched_files
        )
        positions = position_by_file[file_indices]
        return self._records.values.take(
            pa.array(
                self._starts[line_indices] + positions,
                mask=positions >= self._widths[line_indices],
            )
        )

    def parts(
        self, columns: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Split each file into one or more parts; return their file indices, first-part flags and records of ``columns``."""
        file_indices, record_numbers = _repeat_with_offsets(self._n_records)
        fields = [
            self._column(
                name, file_indices, self._first[file_indices] + 1 + record_numbers
            )
            for name in columns
        ]
        part_file_indices, part_numbers = _repeat_with_offsets(
            np.maximum(-(-self._n_records // _PART_RECORDS), 1)
        )
        offsets = np.r_[
            np.searchsorted(file_indices, part_file_indices)
            + part_numbers * _PART_RECORDS,
            len(file_indices),
        ].astype(np.int32)
        return (
            part_file_indices,
            part_numbers == 0,
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, columns)
            ),
        )


def _repeat_with_offsets(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the zero-based offset of each repeat within its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _stream_large_file(packed: BinaryIO, columns: Sequence[str]) -> Iterator[dict]:
    """Yield a large file's ``records`` in parts, followed by a final part with the validation result."""
    result = {"status": "bad_csv", "reason": _NO_HEADER}
    header = b""
    counts = np.zeros(2, np.int64)
    try:
        with packed, gzip.open(packed) as stream:
            for text in iter_record_chunks(stream, _TEXT_AT_ONCE):
                if result.get("reason") not in (None, _NO_HEADER):
                    continue
                chunk = _CsvFileBatch([_validate_csv(header + text)])
                status, reason, header_names, *chunk_counts = (
                    column[0].as_py() for column in chunk.verdicts
                )
                if status != "ok":
                    result = {
                        "status": status,
                        "reason": (
                            f"after {counts[0]} records: {reason}" if header else reason
                        ),
                    }
                    continue
                header, counts = (
                    ",".join(map(_quoted, header_names)) + "\n"
                ).encode(), counts + chunk_counts
                result = {
                    "status": status,
                    "header": header_names,
                    "n_records": counts[0],
                    "n_short": counts[1],
                }
                yield from (
                    {"records": part}
                    for part in (chunk.parts(columns)[2] if columns else ())
                )
    except _GZIP_ERRORS as exc:
        result = {"status": "bad_gzip", "reason": str(exc)}
    yield result | {"has_verdict": True}


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _read_gzip_csv(
    files_df: DataFrame,
    columns: Sequence[str],
    opener: Opener | None = None,
    path: str = "file_path",
) -> DataFrame:
    """Replace ``content`` with the validation result and, if ``columns`` are requested, with parts of ``records``."""
    schema = StructType(
        [*files_df.drop("content").schema, *StructType.fromDDL(_VERDICT)]
    )
    if columns:
        record_schema = StructType(
            [StructField(name, StringType()) for name in columns]
        )
        schema = (
            schema.add("has_verdict", "boolean")
            .add("records", ArrayType(record_schema))
            .add("ticket", "binary")
        )
    arrow_schema = to_arrow_schema(schema)

    def read_small_files(
        passthrough: pa.RecordBatch, group: list[DecompressedFile]
    ) -> Iterator[list]:
        parsed = _CsvFileBatch(group)
        arrays = [*passthrough.columns, *parsed.verdicts]
        if columns:
            file_indices, *part_arrays = parsed.parts(columns)
            arrays = [
                *(column.take(file_indices) for column in arrays),
                *part_arrays,
                pa.nulls(len(file_indices)),
            ]
        yield arrays

    def read_large_file(
        passthrough: pa.RecordBatch, source: bytes | str
    ) -> Iterator[list]:
        packed, hash_input = (
            (opener(source), source.encode())
            if isinstance(source, str)
            else (io.BytesIO(source), source)
        )
        id_field = {"ticket": hashlib.sha256(hash_input).digest()}
        added_cols = arrow_schema.names[passthrough.num_columns :]
        for part in _stream_large_file(packed, columns):
            yield [
                *passthrough.columns,
                *(pa.repeat((part | id_field).get(name), 1) for name in added_cols),
            ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough, contents = batch.drop_columns("content"), batch["content"]
            if opener:
                contents = (
                    content if content.is_valid else file_path
                    for content, file_path in zip(contents, batch[path])
                )
            for group in _batch_small_files(content.as_py() for content in contents):
                read_fn, n_files = (
                    (read_small_files, len(group))
                    if isinstance(group, list)
                    else (read_large_file, 1)
                )
                for arrays in read_fn(passthrough[:n_files], group):
                    yield pa.record_batch(arrays, names=arrow_schema.names).cast(
                        arrow_schema
                    )
                passthrough = passthrough[n_files:]

    return files_df.mapInArrow(read_partition, schema)


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Validate each file and replace its ``content`` with the result.

    ``status`` is ``ok``, ``bad_gzip`` or ``bad_csv``, the latter two with a ``reason``. A readable
    file also has its ``header``, its ``missing_columns`` and its total and short record counts.
    """
    return _read_gzip_csv(files_df, ()).withColumn(
        "missing_columns", F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    )


@dataclass(frozen=True)
class ParsedFiles:
    """``files`` holds the validation result for every file, and ``records`` the readings from the readable ones."""

    files: DataFrame
    records: DataFrame

    def unreadable(self) -> DataFrame:
        return self.files.where("status != 'ok'")


def parse_files(
    files_df: DataFrame,
    text_columns: Sequence[str] = TEXT_COLUMNS,
    opener: Opener | None = None,
    path: str = "file_path",
) -> ParsedFiles:
    """Decompress and parse each file's ``content`` once. All other columns are passed through to both outputs.

    ``text_columns`` and the numeric ``value`` are matched by exact header name, using the first of any
    duplicates. Missing columns, fields missing from short records and empty fields are null. With an
    ``opener``, a file with null ``content`` is streamed from the location in the ``path`` column, never fully loaded.
    """
    passthrough_cols = files_df.drop("content").columns
    parts_df = materialize(
        _read_gzip_csv(files_df, (*text_columns, "value"), opener, path)
    )
    validation_df = parts_df.where("has_verdict")
    record = F.col("record")
    if not (
        rejected_ids_df := validation_df.where(
            "ticket IS NOT NULL AND status != 'ok'"
        ).select("ticket")
    ).isEmpty():
        parts_df = skew_aware_join(parts_df, rejected_ids_df, ["ticket"], "anti")
    records_df = parts_df.select(
        *passthrough_cols, F.explode("records").alias("record")
    ).select(
        *passthrough_cols,
        *[F.nullif(record[name], F.lit("")).alias(name) for name in text_columns],
        parse_decimal(record["value"]).alias("value"),
    )
    return ParsedFiles(
        validation_df.drop("has_verdict", "records", "ticket"), records_df
    )
