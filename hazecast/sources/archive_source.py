"""Spark data source for the archive listing, with partition pruning on sensor and year."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator, Sequence
from itertools import batched

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource

from hazecast.functions.paths import ARCHIVE_SENSOR, ARCHIVE_YEAR
from hazecast.session import materialize, parallelism
from hazecast.sources.file_tree import to_pyarrow_uri
from hazecast.sources.object_store import LISTING, FileSystemStore, list_prefix

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed,
}
_COLUMN_BIT_WIDTHS = {"sensor_id": 64, "year": 32}


class ArchiveSource(datasource.DataSource):
    """Options: ``path`` (a PyArrow URI), ``tasks``, and ``keep_errors`` (emit an error row if a listing fails)."""

    @classmethod
    def name(cls) -> str:
        return "sensor_archive"

    def schema(self) -> str:
        return f"sensor_id bigint, year int, {LISTING}"

    def reader(self, schema: object) -> _ArchiveReader:
        store = FileSystemStore(
            *fs.FileSystem.from_uri(self.options["path"].rstrip("/"))
        )
        return _ArchiveReader(
            store,
            int(self.options.get("tasks", 1)),
            self.options.get("keep_errors") == "true",
        )


class _ArchiveReader(datasource.DataSourceReader):
    def __init__(self, store: FileSystemStore, tasks: int, keep_errors: bool):
        self._store = store
        self._tasks = tasks
        self._keep_errors = keep_errors
        self._pushed: dict[str, list[datasource.Filter]] = {
            column: [] for column in _COLUMN_BIT_WIDTHS
        }

    def pushFilters(
        self, filters: Sequence[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            if (
                type(predicate) in _FILTER_OPERATORS
                and predicate.attribute[0] in self._pushed
            ):
                self._pushed[predicate.attribute[0]].append(predicate)
            else:
                yield predicate

    def _folder_numbers(self, prefix: str, bit_width: int) -> list[int]:
        parent, _, name_prefix = prefix.rpartition("/")
        entries = self._store.filesystem.get_file_info(
            fs.FileSelector(f"{self._store.root}/{parent}", True)
        )
        names = (
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        )
        values = (
            int(name[len(name_prefix) :])
            for name in names
            if re.fullmatch(f"{name_prefix}(0|-?[1-9][0-9]*)", name)
        )
        return [value for value in values if value.bit_length() < bit_width]

    def _wanted(self, column: str, prefix: str) -> list[int]:
        """Return the partition values that match the pushed filters. An equality or IN filter avoids listing the parent."""
        predicates = self._pushed[column]
        literals = [p.value for p in predicates if isinstance(p, datasource.In)]
        literals += [[p.value] for p in predicates if isinstance(p, datasource.EqualTo)]
        candidates = (
            set(literals[0]) - {None}
            if literals
            else self._folder_numbers(prefix, _COLUMN_BIT_WIDTHS[column])
        )
        return sorted(
            n
            for n in candidates
            if all(_FILTER_OPERATORS[type(p)](n, p.value) for p in predicates)
        )

    def partitions(self) -> Sequence[datasource.InputPartition]:
        sensor_ids = self._wanted("sensor_id", ARCHIVE_SENSOR)
        batches = list(batched(sensor_ids, len(sensor_ids) // self._tasks + 1))
        return [datasource.InputPartition(batch) for batch in batches or [()]]

    def read(self, partition: datasource.InputPartition) -> Iterator[tuple]:
        for sensor_id in partition.value:
            year_prefix = f"{ARCHIVE_SENSOR}{sensor_id}{ARCHIVE_YEAR}"
            for year in self._wanted("year", year_prefix):
                for entry in list_prefix(
                    self._store, self._keep_errors, f"{year_prefix}{year}/"
                ):
                    yield sensor_id, year, *entry


def read_archive(
    spark: SparkSession,
    root: str,
    where: Column | str = "true",
    keep_errors: bool = False,
) -> DataFrame:
    """List the archive under ``root`` as ``(sensor_id, year, object_key, size_bytes, modified_at, error)``.

    The filter is applied here and the listing is materialized eagerly, because Spark 4.1 would reapply filters
    pushed down to a Python data source on every later use of the same DataFrame.
    """
    spark.dataSource.register(ArchiveSource)
    reader = spark.read.format(ArchiveSource.name()).options(
        tasks=parallelism(spark), keep_errors=keep_errors
    )
    return materialize(reader.load(to_pyarrow_uri(spark, root)).filter(where))
