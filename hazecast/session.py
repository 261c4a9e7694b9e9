"""Spark session setup, and the shared scratch space where jobs materialize intermediate results for reuse."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, StructType

from hazecast.folders import Folder, TempFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
OPEN_FOLDERS = 48

_SQL_DEFAULTS = {
    # Spark's default minimum partition sizes would leave most cores idle on a few well-compressed megabytes.
    # Large inputs are governed by the maximum sizes; see configure_task_sizing.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # A task that writes at most this many partition directories does not need to sort its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FOLDERS),
    "spark.sql.python.filterPushdown.enabled": "true",
}

# One row of weights or samples can be megabytes, and a reader may decompress a whole row group at once.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}

# A reading takes a few bytes in a file or a shuffle, but about ten times that during aggregation or sorting.
_NARROW_ROWS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_ROWS_PER_TASK = 500_000
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_OWN_FIRST_PARTITIONS = "spark.hazecast.chosenPartitions"

_MOST_THREADS = 16

_scratch_lock = threading.Lock()
_scratch_roots: WeakKeyDictionary[SparkContext, TempFolder] = WeakKeyDictionary()
_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "block_scratch", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. None of the settings affect results."""
    builder = SparkSession.builder.appName("hazecast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Jobs share most of their stages, so their generated code is worth caching.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.codegen.useIdInClassName": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which the cluster operator tunes to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallelism(spark: SparkSession, work: float = 0) -> int:
    """Return the task count for stages whose cost depends on per-row work rather than input size.

    This is a few tasks per core, or more if ``work``, measured in full tasks, requires it.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        num_cores, min(get_shuffle_partitions(spark), 4 * num_cores), math.ceil(work)
    )


def _get_shared_folder(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return Folder(spark, "file://" + tempfile.gettempdir())


def _get_scratch_root(spark: SparkSession) -> Folder:
    with _scratch_lock:
        if spark.sparkContext not in _scratch_roots:
            _scratch_roots[spark.sparkContext] = TempFolder.inside(
                _get_shared_folder(spark), "hazecast"
            )
        return _scratch_roots[spark.sparkContext]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder configured by ``spark.checkpoint.dir``."""
    return TempFolder.inside(
        _scoped_scratch_folder.get() or _get_scratch_root(spark), label
    ).path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, to bound the disk usage of long-running jobs."""
    folder = TempFolder.inside(_get_scratch_root(spark), "block")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def remove_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space. DataFrames backed by it can no longer be read."""
    with _scratch_lock:
        if root := _scratch_roots.pop(spark.sparkContext, None):
            root.remove()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default SQL settings for these jobs without overriding any that the user has set.

    The settings are never reverted, so query plans do not depend on what other threads are doing.
    """
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
    _set_conf_defaults(spark, _SQL_DEFAULTS | listing_conf)


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure_task_sizing(spark: SparkSession, n_rows: int) -> None:
    """Set partition sizing defaults for ``n_rows`` narrow rows, so task count scales with the data, not task size.

    Shuffles start with enough partitions, and adaptive query execution coalesces those that turn out small.
    """
    if (num_tasks := math.ceil(n_rows / _ROWS_PER_TASK)) <= 2:
        return
    _set_conf_defaults(spark, _NARROW_ROWS)
    current = spark.conf.get(_FIRST_PARTITIONS, None)
    if current == spark.conf.get(_OWN_FIRST_PARTITIONS, None) and num_tasks > int(
        current or get_shuffle_partitions(spark)
    ):
        for key in (_FIRST_PARTITIONS, _OWN_FIRST_PARTITIONS):
            spark.conf.set(key, str(num_tasks))


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for grouping and sorting ``n_rows`` narrow rows, or None if few enough to let Spark choose."""
    return (
        parallelism(spark, n_rows / _ROWS_PER_TASK)
        if n_rows > 2 * _ROWS_PER_TASK
        else None
    )


def configure_grouping_tasks(df: DataFrame) -> int | None:
    """Count a job's narrow input rows, call :func:`configure_task_sizing` and return :func:`estimate_num_tasks`."""
    spark, n_rows = df.sparkSession, df.count()
    configure_task_sizing(spark, n_rows)
    return estimate_num_tasks(spark, n_rows)


def parquet_options(frame: DataFrame) -> dict[str, str]:
    """Return writer options that limit the memory needed to read a table with array or binary columns."""
    has_wide_rows = any(
        isinstance(field.dataType, (ArrayType, BinaryType)) for field in frame.schema
    )
    return _SMALL_ROW_GROUPS if has_wide_rows else {}


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet folder, using all cores even if the input is small."""
    apply_defaults(frame.sparkSession)
    frame.write.options(**parquet_options(frame)).partitionBy(*partition_by).parquet(
        path
    )


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a Parquet table in the scratch space and read it back, so it is computed only once.

    The table survives executor loss, and its readers get column pruning and accurate size statistics.
    Columns in ``partition_by`` come last, and filters on them benefit from partition pruning.
    """
    if frame in _materialized_folders:
        return frame
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    write_parquet(frame, path, partition_by)
    return read_materialized(Folder(spark, path), frame.schema)


def read_materialized(folder: Folder, schema: StructType) -> DataFrame:
    """Read a newly written Parquet folder and register it so that :func:`materialize` does not rewrite it."""
    df = folder.spark.read.schema(schema).parquet(folder.path)
    _materialized_folders[df] = folder
    return df


def get_materialized_bytes(frame: DataFrame) -> int:
    """Return the size on disk of a DataFrame returned by :func:`materialize`."""
    return _materialized_folders[frame].size()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so each can use the cores that the others leave idle."""
    apply_defaults(spark)
    with ThreadPoolExecutor(max_workers=_MOST_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
