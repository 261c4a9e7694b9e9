"""Output tables stored as plain partitioned directories, where a job overwrites only the data it processed."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazecast.folders import Folder, TempFolder
from hazecast.operators.skew import skew_aware_join
from hazecast.session import (
    apply_defaults,
    materialize,
    parquet_options,
    read_materialized,
    run_concurrently,
    write_parquet,
)
from hazecast.settings import CITY, Keys
from hazecast.sources.new_partitions import (
    PARTITION_KEY_COLUMN,
    write_new_partitions,
    partition_path,
    with_partition_key,
)

DEFAULT_BUCKETS = 16

# Session config key: a table whose initial write has more partitions than this uses a bucketed layout.
MOST_FOLDERS = "spark.hazecast.mostFolders"
_DEFAULT_MOST_FOLDERS = 256
_PARTITIONS_PER_BUCKET = 256
_MOST_BUCKETS = 1_024
_BUCKETS = "_buckets"

# Up to this many partitions are read directly by path. Above it, the table is listed and pruned with a join.
_NAMED_PARTITIONS = 256
# Roughly one year of hourly readings for a single parameter.
_SHORT_ROW_GROUP = 8_192
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "json": _TIME_FORMAT,
    "csv": {
        **_TIME_FORMAT,
        "header": True,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table stored in ``folder`` and partitioned by ``partition_by``. Concurrent writers are not supported.

    ``computed`` maps derived integer partition columns, which are not part of ``schema``, to SQL expressions.
    If ``cluster_by`` is set, files are sorted by it and use small row groups, so a filter on its first column
    skips most of them.

    Partitions are replaced with Spark's overwrite mode, and nothing else is ever deleted. A partition that loses
    all its rows keeps a zero-row file, so any reader of the directory sees only valid rows.

    Creating, listing and opening a directory costs as much as processing thousands of rows. If a key-partitioned
    table starts with more than :data:`MOST_FOLDERS` partitions, they are therefore hashed into shared bucket
    directories and sorted within each file. Partitions can still be read and replaced individually, but changing
    one rewrites the files of its bucket.
    """

    folder: Folder
    schema: StructType | str
    partition_by: Keys = CITY
    computed: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    cluster_by: Keys = ()

    @classmethod
    def bucketed(
        cls,
        folder: Folder,
        schema: StructType | str,
        key: str,
        buckets: int = DEFAULT_BUCKETS,
    ) -> Table:
        """Define a hash-bucketed table, for data with too few rows per key to justify a directory each.

        ``buckets`` must not change once the table has been written.
        """
        bucket_column = f"bucket_of_{buckets}"
        return cls(
            folder,
            schema,
            [bucket_column],
            {bucket_column: f"pmod(xxhash64({key}), {buckets})"},
        )

    @classmethod
    def monthly(cls, folder: Folder, schema: str) -> Table:
        """Define a table partitioned by month, so rows arriving roughly in ``ts`` order leave old months untouched."""
        return cls(folder, schema, ["month"], {"month": "year(ts) * 100 + month(ts)"})

    @property
    def _spark(self) -> SparkSession:
        return self.folder.spark

    @cached_property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @cached_property
    def _stored_struct(self) -> StructType:
        struct = StructType(list(self._struct.fields))
        for name in self.computed:
            struct.add(name, "long")
        return struct

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *[f"bigint({sql}) AS {name}" for name, sql in self.computed.items()]
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self._struct
        ]
        return self._with_partitions(df.selectExpr(*casts))

    def _partitions(self, df: DataFrame) -> DataFrame:
        """Return the distinct partition values as strings. ``df`` must contain the partition columns."""
        return df.select(
            *[F.col(name).cast("string") for name in self.partition_by]
        ).distinct()

    def _subfolder(self, partition: Row) -> Folder:
        return self.folder / partition_path(self.partition_by, partition)

    def _load(self, folders: list[Folder]) -> DataFrame:
        if paths := [folder.path for folder in folders if folder.exists()]:
            apply_defaults(self._spark)
            reader = self._spark.read.schema(self._stored_struct).options(
                **_FORMAT_OPTIONS.get(self.file_format, {})
            )
            return reader.load(paths, self.file_format, basePath=self.folder.path)
        null_exprs = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self._stored_struct
        ]
        return self._spark.range(1).selectExpr(*null_exprs).limit(0)

    @property
    def _is_by_key(self) -> bool:
        return any(name not in self.computed for name in self.partition_by)

    def _buckets(self) -> Table | None:
        """Return a view of this table partitioned by bucket, or ``None`` if it is not stored that way."""
        if not (self._is_by_key and (markers := (self.folder / _BUCKETS).names())):
            return None
        bucket_column = f"bucket_of_{markers[0]}"
        hash_args = ", ".join(f"string({key})" for key in self.partition_by)
        computed = {bucket_column: f"pmod(xxhash64({hash_args}), {markers[0]})"}
        sort_columns = (*self.partition_by, *self.cluster_by)
        return Table(
            self.folder,
            self._stored_struct,
            [bucket_column],
            computed,
            self.file_format,
            sort_columns,
        )

    def _has_folders(self) -> bool:
        return self.folder.has_any(f"{self.partition_by[0]}=*")

    def _needs_layout(self) -> bool:
        return self._is_by_key and not self._buckets() and not self._has_folders()

    def _lay_out(self, scope: DataFrame) -> Table | None:
        """Choose a new table's layout from the partition count of ``scope``, then return :meth:`_buckets`."""
        if self._needs_layout():
            n_partitions = self._partitions(self._with_partitions(scope)).count()
            if n_partitions > int(
                self._spark.conf.get(MOST_FOLDERS, str(_DEFAULT_MOST_FOLDERS))
            ):
                target_buckets = math.ceil(n_partitions / _PARTITIONS_PER_BUCKET)
                (self.folder / _BUCKETS).mark(
                    str(min(max(target_buckets, DEFAULT_BUCKETS), _MOST_BUCKETS))
                )
        return self._buckets()

    def bucket(self, scope: DataFrame) -> Column | None:
        """Return the bucket expression for writing ``scope``, or ``None`` if each partition has its own directory."""
        self.recover()
        bucket_table = self._lay_out(scope)
        return F.expr(*bucket_table.computed.values()) if bucket_table else None

    def _named(self, df: DataFrame) -> DataFrame:
        """Return the distinct partition values cast to the table's types. ``df`` must contain the partition columns."""
        typed_columns = [
            F.col(name).cast(self._stored_struct[name].dataType)
            for name in self.partition_by
        ]
        return df.select(*typed_columns).distinct()

    def _sift(self, df: DataFrame, partitions_df: DataFrame, how: str) -> DataFrame:
        """Filter by partition with a ``semi`` or ``anti`` join. Null is a valid partition value, so it is null-safe."""
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.partition_by
        ]
        return df.join(
            partitions_df.toDF(*[f"_{name}" for name in self.partition_by]),
            join_conditions,
            how,
        )

    def _scan(self, scope: DataFrame | None) -> DataFrame:
        if bucket_table := self._buckets():
            if scope is None:
                return bucket_table.read()
            partitions_df = materialize(self._named(self._with_partitions(scope)))
            df = bucket_table.read(partitions_df)
            key = self.partition_by[0]
            if (
                len(partitions := partitions_df.take(_NAMED_PARTITIONS + 1))
                <= _NAMED_PARTITIONS
            ):
                # Unlike a join, a filter is pushed down, so the reader can skip row groups for other keys.
                df = df.filter(
                    F.col(key).isin(list({row[key] for row in partitions} - {None}))
                    | F.isnull(key)
                )
            return self._sift(df, partitions_df, "semi")
        if scope is None or not self.folder.exists():
            return self._load([self.folder])
        scope = self._with_partitions(scope)
        if (
            len(partitions_df := self._partitions(scope).take(_NAMED_PARTITIONS + 1))
            <= _NAMED_PARTITIONS
        ):
            return self._load(
                [self._subfolder(partition) for partition in partitions_df]
            )
        # Spark applies dynamic partition pruning only if the other side of the join has a filter.
        affected_df = materialize(scope.groupBy(*self.partition_by).count()).filter(
            "count > 0"
        )
        return self._load([self.folder]).join(
            affected_df, list(self.partition_by), "semi"
        )

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read the current rows of all partitions, or only those in ``scope``. An unwritten table reads as empty."""
        return self._scan(scope).select(*self._struct.names)

    def replace(
        self, df: DataFrame, scope: DataFrame | None = None, arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any other partitions in ``scope``.

        Set ``arranged`` if ``df`` is already sorted by :meth:`bucket`, partition and ``cluster_by``, to skip the
        shuffle when writing a new table. Without ``scope``, adding new partitions does not modify existing files.
        """
        self.recover()
        if scope is None and (self._needs_layout() or self._buckets()):
            df = materialize(df)
        if bucket_table := self._lay_out(df if scope is None else scope):
            if not bucket_table._has_folders():
                bucket_table.replace(self._conform(df), arranged=arranged)
            elif scope is None and self._can_append() and self._scan(df).isEmpty():
                bucket_table._append(self._conform(df))
            else:
                self._exchange(bucket_table, df, scope)
        elif scope is not None and self.folder.exists():
            self.update(scope, lambda existing_df: df, may_empty=True)
        else:
            self._publish(self._conform(df), arranged)

    def upsert(self, df: DataFrame, on: Keys, scope: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing existing rows whose ``on`` keys appear in ``scope`` (default: ``df``)."""
        bucket_table = self._buckets() if set(self.partition_by) <= set(on) else None
        df = materialize(self._conform(df)) if bucket_table else df
        keys_df = (df if scope is None else scope).select(*on)

        def merge(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(keys_df, list(on), "anti").unionByName(
                df.select(*existing_df.columns)
            )

        if bucket_table:
            # The anti join on ``on`` already preserves a bucket's other partitions, so they need no separate handling.
            bucket_table.update(
                materialize(self._named(keys_df).union(self._named(df))),
                merge,
                scope is not None,
            )
        else:
            self.update(keys_df, merge, may_empty=scope is not None)

    def extend(self, df: DataFrame, on: Keys, scope: DataFrame) -> None:
        """Like :meth:`upsert`, but append files to the buckets when none of the keys exist yet.

        An interrupted call can leave the rows partially written until it is retried.
        """
        self.recover()
        bucket_table = self._buckets()
        if (
            bucket_table
            and self._can_append()
            and bucket_table.read(scope).join(scope, list(on), "semi").isEmpty()
        ):
            bucket_table._append(self._conform(df))
        else:
            self.upsert(df, on, scope)

    def _can_append(self) -> bool:
        """Check that no killed append left a ``_temporary`` directory, whose files the next append would commit."""
        return not self.folder.has("_temporary")

    def _append(self, df: DataFrame) -> None:
        self._save(self._arrange(self._conform(df)), "append")

    def update(
        self,
        scope: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        may_empty: bool = False,
    ) -> None:
        """Rewrite the partitions in ``scope`` by applying ``transform`` to their existing rows.

        Overwriting partitions is not atomic, and a merge cannot be recomputed from a partially overwritten
        table, so the new data is fully staged first. If the commit is interrupted, the next write to the
        table completes it from the staged data.
        """
        self.recover()
        if bucket_table := self._lay_out(scope):
            if bucket_table._has_folders():
                self._exchange(
                    bucket_table,
                    transform(self.read(scope)),
                    scope if may_empty else None,
                )
            else:
                bucket_table.replace(
                    self._conform(transform(self._load([]).select(*self._struct.names)))
                )
            return
        if not self.folder.exists():
            self._publish(self._conform(transform(self.read())))
            return

        existing_df = self._scan(scope)
        staging_dir = TempFolder.inside(self.folder / "_pending", "change")
        write_parquet(
            self._conform(transform(existing_df.select(*self._struct.names))),
            (staging_dir / "rows").path,
        )
        if may_empty:
            emptied_df = self._partitions(existing_df).subtract(
                self._partitions(self._pending_rows(staging_dir))
            )
            write_parquet(emptied_df, (staging_dir / "emptied").path)
        staging_dir.mark("_READY")
        self._swap_in(staging_dir)
        staging_dir.unmark("_READY")
        staging_dir.remove()

    def _exchange(self, buckets: Table, df: DataFrame, scope: DataFrame | None) -> None:
        """Replace the partitions in ``df`` and ``scope`` with ``df``, preserving the rest of each bucket."""
        df = materialize(self._conform(df))
        partitions_df = self._named(df)
        partitions_df = materialize(
            partitions_df
            if scope is None
            else partitions_df.union(self._named(self._with_partitions(scope)))
        )
        buckets.update(
            partitions_df,
            lambda existing_df: self._sift(
                existing_df, partitions_df, "anti"
            ).unionByName(df),
            scope is not None,
        )

    def _pending_rows(self, staging_dir: Folder) -> DataFrame:
        return read_materialized(staging_dir / "rows", self._stored_struct)

    def _swap_in(self, staging_dir: Folder) -> None:
        self._publish(self._pending_rows(staging_dir))
        if staging_dir.has("emptied"):
            partition_schema = ", ".join(f"{name} string" for name in self.partition_by)
            emptied_df = self._spark.read.schema(partition_schema).parquet(
                (staging_dir / "emptied").path
            )
            for batch in batched(emptied_df.toLocalIterator(), _NAMED_PARTITIONS):
                run_concurrently(
                    self._spark,
                    *[partial(self._empty, partition) for partition in batch],
                )

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self._load([]).drop(*self.partition_by)

    def _empty(self, partition: Row) -> None:
        writer = self._no_rows.write.options(
            **_FORMAT_OPTIONS.get(self.file_format, {})
        )
        writer.save(self._subfolder(partition).path, self.file_format, "overwrite")

    def recover(self) -> None:
        """Complete any staged commit that an earlier run left unfinished. Called before every write."""
        for name in (self.folder / "_pending").names():
            staging_dir = self.folder / "_pending" / name
            if staging_dir.has("_READY") and not staging_dir.has("_PUBLISHED"):
                (self._buckets() or self)._swap_in(staging_dir)
                staging_dir.mark("_PUBLISHED")

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes each small partition as one file and splits large ones across tasks.
        return df.hint("rebalance", *self.partition_by).sortWithinPartitions(
            *self.partition_by, *self.cluster_by
        )

    def _publish(self, df: DataFrame, arranged: bool = False) -> None:
        apply_defaults(df.sparkSession)
        if (
            self._is_by_key
            and self.file_format == "parquet"
            and self.folder.uri().startswith("file:")
        ):
            if not self.folder.exists():
                self._add(df if arranged else self._arrange(df))
                self.folder.mark("_SUCCESS")
                return
            df, arranged = materialize(df), False
            if (
                len(self._partitions(df).take(_NAMED_PARTITIONS + 1))
                > _NAMED_PARTITIONS
            ):
                existing_keys_df = self._add(self._arrange(df))
                df = skew_aware_join(
                    with_partition_key(df, self.partition_by),
                    existing_keys_df,
                    [PARTITION_KEY_COLUMN],
                    "semi",
                ).drop(PARTITION_KEY_COLUMN)
        self._overwrite(df if arranged else self._arrange(df))

    def _add(self, df: DataFrame) -> DataFrame:
        return write_new_partitions(
            df,
            self.folder,
            self.partition_by,
            _SHORT_ROW_GROUP if self.cluster_by else None,
        )

    def _overwrite(self, df: DataFrame) -> None:
        # A new table has nothing to overwrite, and append mode commits it by moving whole directory trees.
        self._save(df, "overwrite" if self.folder.exists() else "append")

    def _save(self, df: DataFrame, mode: str) -> None:
        options = parquet_options(df)
        if self.cluster_by:
            options = options | {"parquet.block.row.count.limit": str(_SHORT_ROW_GROUP)}
        writer = df.write.partitionBy(*self.partition_by).options(**options)
        writer = writer.options(
            partitionOverwriteMode="dynamic",
            **_FORMAT_OPTIONS.get(self.file_format, {}),
        )
        writer.save(self.folder.path, self.file_format, mode)


def write_tables(
    dest: Folder,
    dataframes: Mapping[str, DataFrame],
    scope: DataFrame | None = None,
    partition_by: Keys = CITY,
    file_format: str = "parquet",
    bucketed: Collection[str] = (),
) -> dict[str, Table]:
    """Concurrently write each DataFrame to the table of the same name under ``dest``; see :meth:`Table.replace`.

    Tables listed in ``bucketed`` have few rows per key, so they are hash-bucketed instead of partitioned by key.
    """

    def write_table(name: str, df: DataFrame) -> Table:
        if name in bucketed:
            table = Table.bucketed(dest / name, df.schema, partition_by[0])
            table.upsert(df, partition_by, scope)
        else:
            table = Table(dest / name, df.schema, partition_by, {}, file_format)
            table.replace(df, scope)
        return table

    return dict(
        zip(
            dataframes,
            run_concurrently(
                dest.spark,
                *[partial(write_table, *item) for item in dataframes.items()],
            ),
        )
    )
