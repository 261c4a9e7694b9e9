"""Streaming job that ingests archive objects into the readings store as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazecast.operators.catalog import build_download_plan
from hazecast.plans.ingest import FILE_KEY, FileSet, ReadingsStore
from hazecast.session import materialize
from hazecast.settings import FIRST_YEAR, LAST_YEAR
from hazecast.sources.archive import TableArchive
from hazecast.streaming.runner import start


def keep_readings_store(
    objects: DataFrame,
    catalog: DataFrame,
    dest: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of archive objects into the :class:`ReadingsStore` at ``dest``.

    Objects with the same file name are deduplicated by keeping the greatest object key, regardless of arrival
    order. The selected object replaces that file's rows, so replaying a batch does not create duplicates.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = ReadingsStore(batch_df.sparkSession, dest)
        archive = TableArchive(batch_df)
        plan_df = materialize(
            build_download_plan(
                batch_df.drop("content"), catalog, first_year, last_year
            )
        )
        store.files.recover()
        existing_df = store.files.read(plan_df).selectExpr(
            *FILE_KEY, "object_key AS held_key"
        )
        updates_df = plan_df.join(existing_df, list(FILE_KEY), "left").filter(
            "held_key IS NULL OR object_key >= held_key"
        )
        store.replace_files(FileSet(updates_df.drop("held_key"), archive.fetch))

    return start(objects, merge_batch, f"{dest}/_progress", every)
