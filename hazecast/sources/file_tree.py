"""Distributed listing, reading and writing of a directory tree of raw files.

Spark has no sink for raw bytes, and its ``binaryFile`` source skips empty files and names
that start with a dot or an underscore, all of which must be included here.

Object store keys are not always valid file system paths. A path segment that is empty, ``.`` or ``..`` is
therefore escaped by appending ``%-``, and a file whose path is also a folder is stored as ``%=`` inside that folder.
Listings reverse both escapes, and all other names are unchanged.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize, parallelism, get_materialized_bytes
from hazecast.tasks import flat_map_rows

_ENTRY = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_FILLER, _OWN_FILE = "%-", "/%="
_RESERVED_PART = re.compile(r"(?<![^/])(?:\.{0,2}|%=)(?:%-)*(?![^/])")
# This many bytes of a materialized listing cover a few thousand files, regardless of the tree's size.
_LISTED_BYTES_PER_TASK = 64 * 1024
_ROW_BYTES = 8 << 20
# Each read from an object store is a separate request.
_READ_BYTES = 4 << 20
# On these file systems a file becomes visible only once complete, and folders need not be created.
_OBJECT_STORES = ("s3", "gcs", "abfs")

# Opens a file by name inside a task.
Opener = Callable[[str], BinaryIO]


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a PyArrow URI."""
    return Folder(spark, path).uri().replace("s3a://", "s3://", 1)


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system that tasks can use and the path within it."""
    return fs.FileSystem.from_uri(to_pyarrow_uri(spark, path))


def repartition_files(files_df: DataFrame, path_col: str) -> DataFrame:
    """Repartition rows that each trigger an I/O request across all cores, at most a few thousand per task.

    Each task gets a sorted range of paths, so the store can serve consecutive requests from the same folder.
    """
    files_df = materialize(files_df)
    num_tasks = parallelism(
        files_df.sparkSession, get_materialized_bytes(files_df) / _LISTED_BYTES_PER_TASK
    )
    return files_df.repartitionByRange(num_tasks, path_col).sortWithinPartitions(
        path_col
    )


def _with_file_metadata(
    files_df: DataFrame,
    path_col: str,
    opener: Opener,
    most_bytes: int,
    keep_errors: bool,
) -> DataFrame:
    read_fn = partial(_read_and_hash_file, opener, most_bytes, keep_errors)
    added_schema = "content binary, n_bytes bigint, sha256 string"
    return flat_map_rows(
        repartition_files(files_df, path_col),
        read_fn,
        [path_col],
        files_df.columns,
        added_schema,
    )


def with_small_contents(
    files_df: DataFrame, path_col: str, opener: Opener
) -> DataFrame:
    """Add the ``sha256`` of the file at ``path_col``, and its ``content`` unless that is too large for a row."""
    return _with_file_metadata(files_df, path_col, opener, _ROW_BYTES, False).drop(
        "n_bytes"
    )


def with_digests(
    files_df: DataFrame, path_col: str, opener: Opener, keep_errors: bool = False
) -> DataFrame:
    """Add ``n_bytes`` and ``sha256``. A read error fails the task, or leaves both null if ``keep_errors`` is set."""
    return _with_file_metadata(files_df, path_col, opener, 0, keep_errors).drop(
        "content"
    )


class FileTree:
    """A directory tree of files under ``root``. Every ``file_path`` is relative to ``root``.

    If a URI alone is not enough to access the files, pass a PyArrow ``filesystem`` and a ``root`` within it.
    """

    def __init__(
        self, spark: SparkSession, root: str, filesystem: fs.FileSystem | None = None
    ):
        self.path = root if filesystem is None else None
        if filesystem is None:
            filesystem, root = resolve_filesystem(spark, root)
        self.spark = spark
        self.filesystem = filesystem
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.root).type == fs.FileType.Directory

    def require(self) -> None:
        """Raise if the root does not exist, so that a mistyped path is not treated as an empty tree."""
        if not self.exists():
            raise FileNotFoundError(f"there is no folder {self.root}")

    def _spread(self, files_df: DataFrame) -> DataFrame:
        return files_df.repartition(parallelism(self.spark), "file_path")

    def list(self, folders_df: DataFrame | None = None, fan_out: int = 2) -> DataFrame:
        """List ``(file_path, size_bytes, modified_at)`` for all files, or for those under ``folders_df``.

        The folders found at each of the first ``fan_out`` levels are repartitioned across all tasks,
        so a large folder is not traversed by a single task.
        """
        self.require()
        if folders_df is None:
            entries_df = self.spark.range(0, 1, numPartitions=1).select(
                F.lit(None).cast("string").alias("file_path")
            )
        else:
            entries_df = self._spread(folders_df.toDF("file_path").dropna()).distinct()
        entries_df = entries_df.selectExpr(
            "file_path", "true AS is_folder", "0L AS size_bytes", "0L AS modified_at"
        )
        for level in range(fan_out + 1):
            entries_df = self._spread(entries_df) if level else entries_df
            list_fn = partial(_descend, self.filesystem, self.root, level == fan_out)
            entries_df = flat_map_rows(
                entries_df, list_fn, entries_df.columns, [], _ENTRY
            )
        return entries_df.drop("is_folder")

    def read(self, files_df: DataFrame) -> DataFrame:
        """Add each file's full ``content``. A read error fails the task, so that Spark retries it."""
        return _with_file_metadata(
            files_df, "file_path", self.opener, sys.maxsize, False
        ).drop("n_bytes", "sha256")

    def read_small(self, files_df: DataFrame) -> DataFrame:
        """Add each file's ``sha256`` and ``content``. Large files get null content; stream them with :attr:`opener`."""
        return with_small_contents(files_df, "file_path", self.opener)

    def digests(self, files_df: DataFrame, keep_errors: bool = False) -> DataFrame:
        """Return ``(file_path, n_bytes, sha256)`` for the files' current contents."""
        return with_digests(
            files_df.select("file_path"), "file_path", self.opener, keep_errors
        )

    @property
    def opener(self) -> Opener:
        """A callable that opens a file by its path inside a task."""
        return partial(open_file, self.filesystem, self.root)

    def _create(self) -> None:
        self.filesystem.create_dir(self.root)
        if not _is_object_store(self.filesystem):
            self.filesystem.create_dir(_drafts(self.filesystem, self.root))

    def copy(self, files_df: DataFrame, source_col: str, opener: Opener) -> DataFrame:
        """Eagerly copy each file from ``source_col`` to ``file_path``, and add its ``sha256`` or an ``error``.

        A single task reads, hashes and writes each file in chunks, so its content is never loaded into a row and it
        can be any size. An interrupted copy leaves the tree unchanged.
        """
        self._create()
        copy_fn = partial(_copy, self.filesystem, self.root, opener)
        added_schema = "sha256 string, error string"
        return materialize(
            flat_map_rows(
                repartition_files(files_df, source_col),
                copy_fn,
                [source_col, "file_path"],
                files_df.columns,
                added_schema,
            )
        )

    def write(self, files_df: DataFrame) -> DataFrame:
        """Eagerly write each row's ``content``, and return the rows with an ``error`` message, null on success.

        Where partial writes would be visible, a file is staged next to the tree and then moved into place, so
        a failed task corrupts nothing. Rows that already have an ``error`` are passed through without writing.
        """
        self._create()
        return self._write_rows(
            files_df, partial(_write_entry, self.filesystem, self.root)
        )

    def _write_rows(
        self, files_df: DataFrame, write_fn: Callable[..., Iterator[tuple]]
    ) -> DataFrame:
        defaults = {"error": F.lit(None).cast("string"), "is_folder": F.lit(False)}
        filled_df = files_df.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in files_df.columns
            }
        )
        passthrough_cols = [
            name for name in files_df.columns if name not in ("content", *defaults)
        ]
        return materialize(
            flat_map_rows(
                filled_df,
                write_fn,
                ["file_path", "content", *defaults],
                passthrough_cols,
                "error string",
            )
        )

    def unpack(self, files_df: DataFrame) -> FileTree:
        """Write every ``(file_path, content)`` row as a file, and raise if any write fails.

        A new tree on a mounted file system is staged and then moved as a whole, so it needs no per-file staging.
        """
        depths = F.sequence(F.lit(1), F.size(F.split("file_path", "/")) - 1, F.lit(1))
        ancestors_df = files_df.filter(F.col("file_path").contains("/")).select(
            "file_path", F.explode(depths).alias("depth")
        )
        folders_df = ancestors_df.selectExpr(
            "substring_index(file_path, '/', depth) AS file_path"
        ).distinct()
        collisions_df = folders_df.join(files_df, "file_path", "semi").withColumn(
            "is_folder", F.lit(True)
        )
        flagged_df = skew_aware_join(
            files_df.select("file_path", "content"),
            collisions_df,
            ["file_path"],
            "left",
        )
        # A speculative task attempt might still be writing its files after the move.
        is_speculative = (
            self.spark.conf.get("spark.speculation", "false").strip().lower() == "true"
        )
        if self.filesystem.type_name != "local" or self.exists() or is_speculative:
            _raise_on_write_error(self.write(flagged_df))
            return self
        staging_dir = f"{_drafts(self.filesystem, self.root)}-{uuid.uuid4().hex}"
        self.filesystem.create_dir(staging_dir)
        try:
            _raise_on_write_error(
                self._write_rows(
                    flagged_df,
                    partial(_write_entry, self.filesystem, staging_dir, drafted=False),
                )
            )
            self.filesystem.move(staging_dir, self.root)
        finally:
            with suppress(OSError):
                self.filesystem.delete_dir(staging_dir)
        return self


def _raise_on_write_error(results_df: DataFrame) -> None:
    if failure := results_df.filter("error IS NOT NULL").first():
        raise OSError(f"cannot write {failure.file_path}: {failure.error}")


def _to_storage_path(root: str, path: str) -> str:
    return f"{root}/{_RESERVED_PART.sub(lambda match: match[0] + _FILLER, path)}"


def _to_logical_path(root: str, storage_path: str) -> str:
    path = storage_path[len(root) + 1 :].removesuffix(_OWN_FILE)
    return _RESERVED_PART.sub(lambda match: match[0].removesuffix(_FILLER), path)


def _descend(
    filesystem: fs.FileSystem,
    root: str,
    to_the_end: bool,
    path: str,
    is_folder: bool,
    *rest,
) -> Iterator[tuple]:
    if not is_folder:
        yield path, False, *rest
        return
    folder = root if path is None else _to_storage_path(root, path)
    selector = fs.FileSelector(folder, allow_not_found=True, recursive=to_the_end)
    try:
        entries = filesystem.get_file_info(selector)
    except NotADirectoryError:
        return
    for entry in entries:
        if entry.is_file:
            yield _to_logical_path(
                root, entry.path
            ), False, entry.size, entry.mtime_ns // 1_000
        elif entry.type == fs.FileType.Directory and not to_the_end:
            yield _to_logical_path(root, entry.path), True, None, None


def list_files_recursive(
    filesystem: fs.FileSystem, root: str, folder: str | None
) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and mtime in microseconds of every file under ``folder``, or under ``root`` if None."""
    return (
        (path, size, mtime)
        for path, _, size, mtime in _descend(filesystem, root, True, folder, True)
    )


def open_file(filesystem: fs.FileSystem, root: str, path: str) -> BinaryIO:
    storage_path = _to_storage_path(root, path)
    try:
        return filesystem.open_input_stream(storage_path, compression=None)
    except OSError:
        if not filesystem.get_file_info(storage_path + _OWN_FILE).is_file:
            raise
    return filesystem.open_input_stream(storage_path + _OWN_FILE, compression=None)


def _read_and_hash_file(
    opener: Opener, most_bytes: int, keep_errors: bool, path: str
) -> Iterator[tuple]:
    chunks, size, digest = [], 0, hashlib.sha256()
    try:
        with opener(path) as stream:
            while chunk := stream.read(_READ_BYTES):
                digest.update(chunk)
                if (size := size + len(chunk)) <= most_bytes:
                    chunks.append(chunk)
    except OSError:
        if not keep_errors:
            raise
        yield None, None, None
    else:
        yield b"".join(chunks) if size <= most_bytes else None, size, digest.hexdigest()


def _is_object_store(filesystem: fs.FileSystem) -> bool:
    return filesystem.type_name.endswith(_OBJECT_STORES)


def _drafts(filesystem: fs.FileSystem, root: str) -> str:
    if _is_object_store(filesystem) and "/" not in root:
        raise OSError(
            f"large files need a folder beside the tree, but {root} is a whole bucket"
        )
    return f"{root}.partial"


def _create_file(filesystem: fs.FileSystem, path: str) -> BinaryIO:
    with suppress(FileNotFoundError):
        return filesystem.open_output_stream(path, compression=None)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def _write_chunks(
    filesystem: fs.FileSystem, path: str, pieces: Iterable[bytes]
) -> None:
    with _create_file(filesystem, path) as stream:
        for chunk in pieces:
            stream.write(chunk)


def _place(
    filesystem: fs.FileSystem, root: str, target: str, pieces: Iterator[bytes]
) -> None:
    """Write a file atomically via a staging file. Only single-chunk writes to an object store skip staging."""
    first_chunks = list(islice(pieces, 2))
    if len(first_chunks) < 2 and _is_object_store(filesystem):
        _write_chunks(filesystem, target, first_chunks)
        return
    # File creation is serialized per directory, so use one per process to avoid lock contention.
    subfolder = "" if _is_object_store(filesystem) else f"/{os.getpid()}"
    staging_path = f"{_drafts(filesystem, root)}{subfolder}/{uuid.uuid4().hex}"
    try:
        _write_chunks(filesystem, staging_path, chain(first_chunks, pieces))
        filesystem.create_dir(posixpath.dirname(target))
        filesystem.move(staging_path, target)
    except (OSError, ValueError):
        with suppress(OSError):
            filesystem.delete_file(staging_path)
        raise


def _copy(
    filesystem: fs.FileSystem, root: str, opener: Opener, source: str, path: str
) -> Iterator[tuple]:
    digest = hashlib.sha256()

    def read_and_hash_chunks(stream: BinaryIO) -> Iterator[bytes]:
        while chunk := stream.read(_READ_BYTES):
            digest.update(chunk)
            yield chunk

    try:
        with opener(source) as stream:
            _place(
                filesystem,
                root,
                _to_storage_path(root, path),
                read_and_hash_chunks(stream),
            )
    except (OSError, ValueError) as exc:
        yield None, str(exc)
    else:
        yield digest.hexdigest(), None


def _write_entry(
    filesystem: fs.FileSystem,
    root: str,
    path: str,
    content: bytes,
    error: str | None,
    is_folder: bool | None,
    drafted: bool = True,
) -> Iterator[tuple]:
    if error is None:
        write_fn = (
            partial(_place, filesystem, root)
            if drafted
            else partial(_write_chunks, filesystem)
        )
        try:
            write_fn(
                _to_storage_path(root, path) + (_OWN_FILE if is_folder else ""),
                iter([content]),
            )
        except (OSError, ValueError) as exc:
            error = str(exc)
    yield (error,)
