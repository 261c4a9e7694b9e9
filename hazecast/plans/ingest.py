"""Ingest sensor files into the readings table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.operators.catalog import (
    SENSOR_YEAR,
    build_download_plan,
    expected_partitions,
    with_path_fields,
)
from hazecast.operators.cleaning import create_cities_df, filter_cities
from hazecast.session import materialize, run_concurrently, configure_task_sizing
from hazecast.settings import FIRST_YEAR, LAST_YEAR, Keys
from hazecast.sources.archive import Archive
from hazecast.sources.file_tree import FileTree, Opener
from hazecast.sources.gzip_csv import (
    TEXT_COLUMNS,
    ParsedFiles,
    inspect_files,
    parse_files,
)
from hazecast.sources.store import Table

FILE_KEY: Keys = (*SENSOR_YEAR, "file_path")

_FILE_SCHEMA = (
    "city string, sensor_id bigint, year int, file_path string, file_name string"
)
_READINGS_SCHEMA = ", ".join(
    [_FILE_SCHEMA, *[f"{name} string" for name in TEXT_COLUMNS], "value double"]
)
_MANIFEST_SCHEMA = (
    f"{_FILE_SCHEMA}, object_key string, sha256 string, status string, n_records bigint"
)
_QUARANTINE_SCHEMA = f"{_FILE_SCHEMA}, object_key string, status string, reason string"


@dataclass(frozen=True)
class FileSet:
    """A ``listing`` of sensor files and a ``fetch`` function that loads the content for a subset of them.

    Keeping the two separate lets joins select files by metadata alone, so file contents are not shuffled.
    If ``opener`` is set, ``fetch`` supplies the ``sha256`` itself and may omit the content of large files,
    which are then opened using the path or key in the column named by ``opened_by``.
    """

    listing: DataFrame
    fetch: Callable[[DataFrame], DataFrame]
    opener: Opener | None = None
    opened_by: str = "file_path"

    def contents(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Fetch ``content`` and its ``sha256`` for ``selected_files``, or for the whole listing by default."""
        fetched = self.fetch(self.listing if selected_files is None else selected_files)
        return (
            fetched
            if self.opener
            else fetched.withColumn("sha256", F.sha2("content", 256))
        )

    def parse(self, text_columns: Sequence[str] = TEXT_COLUMNS) -> ParsedFiles:
        return parse_files(self.contents(), text_columns, self.opener, self.opened_by)


def landed_files(
    tree: FileTree,
    cities: Collection[str] | None = None,
    years: tuple[int, int] | None = None,
) -> FileSet:
    """List the data files in a landing tree, scanning only the requested cities' folders."""
    listing = (
        tree.list()
        if cities is None
        else tree.list(create_cities_df(tree.spark, cities), fan_out=1)
    )
    data_files = with_path_fields(listing.select("file_path")).filter(
        "city IS NOT NULL"
    )
    if years:
        data_files = data_files.filter(F.col("year").between(*years))
    return FileSet(
        data_files.withColumn("object_key", F.lit(None).cast("string")),
        tree.read_small,
        tree.opener,
    )


def list_archive_files(
    archive: Archive,
    catalog: DataFrame,
    cities: Collection[str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> FileSet:
    """List the files in the download plan, to be read directly from the archive."""
    catalog = filter_cities(catalog, cities)
    listing = archive.listing(expected_partitions(catalog, first_year, last_year))
    return FileSet(
        build_download_plan(listing, catalog, first_year, last_year),
        archive.fetch,
        archive.opener,
        "object_key",
    )


class ReadingsStore:
    """The readings, file manifest and quarantine tables under ``dest``.

    ``readings`` is partitioned by city, sensor and year and clustered by parameter, so a job on one
    pollutant skips the others' row groups. ``files`` records the ingested version of each file, and
    ``quarantine`` lists unreadable files with the reason. ``files`` is written last: after an interruption
    it still shows the old versions, so the next run repeats the same merge.
    """

    def __init__(self, spark: SparkSession, dest: str):
        self._folder = Folder(spark, dest)
        self.readings = Table(
            self._folder / "readings",
            _READINGS_SCHEMA,
            SENSOR_YEAR,
            cluster_by=("parameter", "datetime"),
        )
        self.files = Table(self._folder / "files", _MANIFEST_SCHEMA)
        self.quarantine = Table(self._folder / "quarantine", _QUARANTINE_SCHEMA)

    def _store(
        self, parsed: ParsedFiles, upsert_keys: Keys, write_readings: Callable[[], None]
    ) -> None:
        configure_task_sizing(
            self._folder.spark, parsed.files.agg(F.sum("n_records")).first()[0] or 0
        )
        run_concurrently(
            self._folder.spark,
            write_readings,
            lambda: self.quarantine.upsert(
                parsed.unreadable(), upsert_keys, parsed.files
            ),
        )
        self.files.upsert(parsed.files, upsert_keys)

    def load(self, files: FileSet) -> ParsedFiles:
        """Overwrite the sensor-year partitions that ``files`` belong to, leaving all others unchanged."""
        parsed = files.parse()
        self._store(
            parsed,
            SENSOR_YEAR,
            lambda: self.readings.replace(parsed.records, parsed.files),
        )
        return parsed

    def merge(self, files: FileSet, digests: DataFrame | None = None) -> ParsedFiles:
        """Upsert the records of new or modified files by file path, and return those parsed files.

        Only those files are decompressed, and only their sensor-year partitions are rewritten. If ``digests``
        provides ``(file_path, sha256)`` rows, files with an unchanged digest are skipped without being read.
        """
        stored_digests = self.files.read().selectExpr(
            *FILE_KEY, "sha256 AS held_sha256"
        )
        listing = files.listing.join(stored_digests, list(FILE_KEY), "left")
        if digests is not None:
            incoming_digests = digests.selectExpr("file_path", "sha256 AS held_sha256")
            listing = listing.join(incoming_digests, incoming_digests.columns, "anti")
        listing = materialize(listing)
        unchanged_files = files.contents(
            listing.filter("held_sha256 IS NOT NULL")
        ).filter("sha256 = held_sha256")
        changed_files = listing.join(
            unchanged_files.select("file_path"), "file_path", "anti"
        ).drop("held_sha256")
        return self.replace_files(replace(files, listing=changed_files))

    def replace_files(self, files: FileSet) -> ParsedFiles:
        """Upsert the records of ``files``, replacing any previously ingested from the same paths."""
        parsed = files.parse()
        if not parsed.files.isEmpty():
            self._store(
                parsed,
                FILE_KEY,
                lambda: self.readings.upsert(parsed.records, FILE_KEY, parsed.files),
            )
        return parsed


def get_object_quarantine_table(spark: SparkSession, dest: str) -> Table:
    folder = Folder(spark, dest) / "unreadable_objects"
    return Table.bucketed(
        folder, "object_key string, status string, reason string", "object_key"
    )


def validate_objects(objects: DataFrame, dest: str) -> DataFrame:
    """Return each archive object's validation status and record unreadable ones in ``<dest>/unreadable_objects``."""
    validation_results = materialize(
        inspect_files(objects.select("object_key", "content"))
    )
    get_object_quarantine_table(objects.sparkSession, dest).upsert(
        validation_results.filter("status != 'ok'"), ["object_key"], validation_results
    )
    return validation_results


def scan_readings(
    spark: SparkSession,
    root: str,
    dest: str,
    cities: Collection[str] | None = None,
    text_columns: Sequence[str] = TEXT_COLUMNS,
) -> ParsedFiles:
    """Parse a landing tree's files into a single ``records`` DataFrame, even if their headers differ.

    Unreadable files produce no rows and are listed in ``<dest>/quarantine``.
    """
    parsed = landed_files(FileTree(spark, root), cities).parse(text_columns)
    ReadingsStore(spark, dest).quarantine.replace(parsed.unreadable(), parsed.files)
    return parsed


def ingest_archive(
    archive: Archive,
    catalog: DataFrame,
    dest: str,
    cities: Collection[str] | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> ReadingsStore:
    """Load archive files for the sensors in ``catalog`` directly into the store at ``dest``, without a landing tree."""
    store = ReadingsStore(catalog.sparkSession, dest)
    store.load(list_archive_files(archive, catalog, cities, first_year, last_year))
    return store
