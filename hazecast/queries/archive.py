"""Queries over the sensor catalog, the public archive and the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.operators import catalog
from hazecast.operators.catalog import SENSOR_YEAR
from hazecast.plans import ingest
from hazecast.plans.baseline_run import run_baseline_pipeline
from hazecast.plans.download import download, landing_tree
from hazecast.session import new_scratch_path
from hazecast.sources.archive import FolderArchive, TableArchive
from hazecast.sources.file_tree import FileTree
from hazecast.sources.gzip_csv import TEXT_COLUMNS, inspect_files
from hazecast.sources.tables import ensure_min_parallelism, read_table


def _read_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_sensors")


def _read_archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_objects").drop("content")


def _read_archive_objects(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, folder, "archive_objects"))


def unpack_landed_files(spark: SparkSession, folder: str, dest: str) -> FileTree:
    """Write the rows of the ``landed_files`` table as files under ``<dest>/landing``."""
    return landing_tree(Folder(spark, dest)).unpack(
        ensure_min_parallelism(read_table(spark, folder, "landed_files"))
    )


def catalog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the manually maintained sensor list and identify sensors assigned to multiple cities."""
    return catalog.catalog_entries(_read_sensors(spark, folder))


def expected_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List every sensor-year partition that a download requests from the archive, with its key prefix."""
    return catalog.expected_partitions(_read_sensors(spark, folder))


def archive_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a download from the listing alone: select each city's objects and flag those that would be overwritten."""
    selected = catalog.archive_scan(
        _read_archive_listing(spark, folder), _read_sensors(spark, folder)
    )
    return selected.select(
        "city",
        "object_key",
        "sensor_id",
        "year",
        "file_name",
        "size_bytes",
        "overwritten",
    )


def archive_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the archive's files and bytes for every expected sensor and year."""
    counts = catalog.archive_file_counts(
        _read_archive_listing(spark, folder), _read_sensors(spark, folder)
    )
    return counts.select(*SENSOR_YEAR, "n_files", "n_bytes", "last_modified_at")


def missing_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List the expected sensor-year partitions that have no files in the archive."""
    return catalog.missing_partitions(
        catalog.archive_file_counts(
            _read_archive_listing(spark, folder), _read_sensors(spark, folder)
        )
    )


def archive_file_validation(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Validate that each archive object is readable and has the columns required for forecasting."""
    validation_results = ingest.validate_objects(
        _read_archive_objects(spark, folder),
        dest or new_scratch_path(spark, "validation"),
    )
    return validation_results.select(
        "object_key", "status", "n_records", "n_short", "missing_columns"
    )


def header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct CSV headers that consolidation must merge, and when each was in use."""
    valid_files = inspect_files(
        _read_archive_objects(spark, folder).select("modified_at", "content")
    ).filter("status = 'ok'")
    return valid_files.groupBy(F.array_join("header", ",").alias("header")).agg(
        F.count("*").alias("n_files"),
        F.sum("n_records").alias("n_records"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )


def landing_tree_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed files, flagging data files and parsing city, sensor and year from their paths."""
    return catalog.with_path_fields(
        read_table(spark, folder, "landed_files")
    ).selectExpr(
        "file_path",
        "city IS NOT NULL AS is_data",
        *SENSOR_YEAR,
        "file_name",
        "bigint(length(content)) AS n_bytes",
    )


def archive_download(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Download the cataloged sensors' files into an empty directory and list the files written."""
    dest = dest or new_scratch_path(spark, "download")
    result = download(
        TableArchive(_read_archive_objects(spark, folder)),
        _read_sensors(spark, folder),
        dest,
    )
    return result.inventory().select("file_path", "object_key", "n_bytes", "sha256")


def archive_download_resume(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Resume the download that produced ``landed_files`` and report the action taken for each file."""
    dest = dest or new_scratch_path(spark, "download")
    unpack_landed_files(spark, folder, dest)
    result = download(
        TableArchive(_read_archive_objects(spark, folder)),
        _read_sensors(spark, folder),
        dest,
    )
    return result.inventory().select(
        "file_path", "action", "object_key", "n_bytes", "sha256"
    )


def consolidate_readings(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Combine the records of all landed files into one table, merging their schemas by column name."""
    dest = dest or new_scratch_path(spark, "consolidation")
    unpack_landed_files(spark, folder, dest)
    records = ingest.scan_readings(spark, f"{dest}/landing", dest).records
    return records.select(*SENSOR_YEAR, "file_name", *TEXT_COLUMNS, "value")


def archive_to_readings_table(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Unpack the archive to files, ingest them into a readings table and summarize each sensor-year."""
    objects = _read_archive_objects(spark, folder).withColumnRenamed(
        "object_key", "file_path"
    )
    archive = FolderArchive(
        FileTree(spark, new_scratch_path(spark, "archive")).unpack(objects)
    )
    store = ingest.ingest_archive(
        archive,
        _read_sensors(spark, folder),
        dest or new_scratch_path(spark, "readings"),
    )
    file_stats = (
        store.files.read()
        .groupBy(*SENSOR_YEAR)
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("count_if(status != 'ok') AS n_bad_files"),
        )
    )
    row_stats = (
        store.readings.read()
        .groupBy(*SENSOR_YEAR)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(parameter = 'pm25') AS n_pm25"),
            F.expr("count(value) AS n_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    return file_stats.join(row_stats, list(SENSOR_YEAR), "left").fillna(
        0, ["n_rows", "n_pm25", "n_values"]
    )


def readings_table_refresh(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Load the landed files' readings, upsert the archive by file and reconcile the row counts."""
    dest = dest or new_scratch_path(spark, "readings")
    keys = list(SENSOR_YEAR)
    store = ingest.ReadingsStore(spark, dest)
    initial_files = store.load(
        ingest.landed_files(unpack_landed_files(spark, folder, dest))
    ).files
    changed_files = store.merge(
        ingest.list_archive_files(
            TableArchive(_read_archive_objects(spark, folder)),
            _read_sensors(spark, folder),
        )
    ).files

    change_counts = (
        initial_files.alias("old")
        .join(changed_files.alias("new"), list(ingest.FILE_KEY), "full")
        .groupBy(*keys)
        .agg(
            F.expr("sum(old.n_records) AS rows_before"),
            F.expr("sum(IF(new.status IS NULL, 0, old.n_records)) AS rows_removed"),
            F.expr("sum(new.n_records) AS rows_added"),
        )
    )
    final_stats = (
        store.readings.read()
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr("avg(IF(parameter = 'pm25', value, NULL)) AS mean_pm25"),
        )
    )
    reconciliation = change_counts.join(final_stats, keys, "full").fillna(
        0, ["rows_before", "rows_removed", "rows_added", "rows_after"]
    )
    return reconciliation.filter("rows_before > 0 OR rows_after > 0")


def archive_to_baseline_metrics(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Run download, consolidation, cleaning and baseline comparison in one job, and return the stored metrics."""
    archive = TableArchive(_read_archive_objects(spark, folder))
    return run_baseline_pipeline(
        archive,
        _read_sensors(spark, folder),
        dest or new_scratch_path(spark, "baselines"),
    ).read()
