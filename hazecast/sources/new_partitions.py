"""Write many small partitions to a Parquet table on a mounted file system.

On such a file system, Hadoop spawns a process to set permissions on every directory, file and checksum it creates,
and the driver then commits the directories sequentially. With one partition per city or sensor-year, this overhead
far exceeds the cost of writing the data. Tasks therefore write these partitions directly with PyArrow, using
Spark's directory layout. Existing files are never modified.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.folders import Folder, TempFolder
from hazecast.session import materialize
from hazecast.settings import Keys
from hazecast.sources.file_tree import resolve_filesystem, repartition_files
from hazecast.tasks import flat_map_rows

PARTITION_KEY_COLUMN = "_partition"

_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_ROW_GROUP_BYTES = 8 << 20


def partition_path(columns: Keys, values: Sequence[str | None]) -> str:
    """Return the relative Hive-style path that Spark uses for these partition values."""

    def escape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    return "/".join(
        f"{escape(name)}={escape(value or _HIVE_DEFAULT_PARTITION)}"
        for name, value in zip(columns, values)
    )


def with_partition_key(df: DataFrame, partition_by: Keys) -> DataFrame:
    """Add :data:`PARTITION_KEY_COLUMN`, which encodes all partition values as one non-null JSON string."""
    return df.withColumn(
        PARTITION_KEY_COLUMN,
        F.to_json(F.array(*[F.col(name).cast("string") for name in partition_by])),
    )


def write_new_partitions(
    df: DataFrame, folder: Folder, partition_by: Keys, group_rows: int | None = None
) -> DataFrame:
    """Write partitions that do not exist yet and return the :data:`PARTITION_KEY_COLUMN` of those that do.

    Each task's rows should be sorted by partition. All files are staged before any is committed, and only
    output from task attempts that Spark accepted is committed, so retries do not create duplicates.
    """
    staging_dir = TempFolder.inside(folder, "_drafts")
    (filesystem, root), (_, staging_path) = resolve_filesystem(
        folder.spark, folder.path
    ), resolve_filesystem(folder.spark, staging_dir.path)
    metadata = {_SPARK_SCHEMA_METADATA_KEY: df.drop(*partition_by).schema.json()}
    stage_files = partial(
        _write_staging_files,
        filesystem,
        root,
        staging_path,
        list(partition_by),
        metadata,
        group_rows,
    )
    filesystem.create_dir(staging_path)
    try:
        keyed_df = with_partition_key(df, partition_by).drop(*partition_by)
        manifest_df = materialize(
            keyed_df.mapInArrow(
                stage_files,
                f"{PARTITION_KEY_COLUMN} string, subfolder string, name string",
            )
        )
        staged_df = repartition_files(manifest_df, "subfolder").filter(
            "name IS NOT NULL"
        )
        commit_file = partial(_commit_staged_file, filesystem, root, staging_path)
        flat_map_rows(
            staged_df, commit_file, ["subfolder", "name"], [], "moved boolean"
        ).count()
    finally:
        staging_dir.remove()
    return manifest_df.filter("name IS NULL").select(PARTITION_KEY_COLUMN)


def _split_by_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[PARTITION_KEY_COLUMN])
        data = batch.drop_columns([PARTITION_KEY_COLUMN])
        ends = runs.run_ends.to_pylist()
        for partition_key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield partition_key, data.slice(start, end - start)


def _buffer_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_staging_files(
    filesystem: fs.FileSystem,
    root: str,
    aside: str,
    partition_by: Keys,
    metadata: dict[str, str],
    group_rows: int | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    manifest, attempt_id = [], uuid.uuid4().hex
    filesystem.create_dir(f"{aside}/{attempt_id}", recursive=False)
    for partition_key, keyed_batches in groupby(
        _split_by_partition(batches), itemgetter(0)
    ):
        subfolder = partition_path(partition_by, json.loads(partition_key))
        name = None
        if filesystem.get_file_info(f"{root}/{subfolder}").type == fs.FileType.NotFound:
            name = f"{attempt_id}/part-{len(manifest)}-{attempt_id}.parquet"
            row_groups = _buffer_row_groups(map(itemgetter(1), keyed_batches))
            first_group = next(row_groups)
            with (
                filesystem.open_output_stream(
                    f"{aside}/{name}", None, 1 << 16
                ) as stream,
                pq.ParquetWriter(
                    stream,
                    first_group.schema,
                    store_schema=False,
                    store_decimal_as_integer=True,
                ) as writer,
            ):
                writer.add_key_value_metadata(metadata)
                for group in chain([first_group], row_groups):
                    max_rows = max(
                        len(group) // (group.nbytes // _ROW_GROUP_BYTES or 1), 1
                    )
                    writer.write_table(group, min(group_rows or max_rows, max_rows))
        manifest.append((partition_key, subfolder, name))
    if manifest:
        yield pa.record_batch(
            [pa.array(values, pa.string()) for values in zip(*manifest)],
            [PARTITION_KEY_COLUMN, "subfolder", "name"],
        )


def _commit_staged_file(
    filesystem: fs.FileSystem, root: str, aside: str, subfolder: str, name: str
) -> Iterator[tuple]:
    target_path = f"{root}/{subfolder}/{name.rpartition('/')[2]}"
    filesystem.create_dir(f"{root}/{subfolder}")
    try:
        filesystem.move(f"{aside}/{name}", target_path)
    except FileNotFoundError:
        # Another attempt of this task may have already committed the file.
        if not filesystem.get_file_info(target_path).is_file:
            raise
    yield (True,)
