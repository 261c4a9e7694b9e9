"""Map cities to their sensors, and sensors to their archive objects.

These operators use only the archive's *listing*, ``(object_key, size_bytes, modified_at)``, and
never read object contents.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions.paths import (
    archive_prefix,
    key_fields,
    landing_path,
    path_fields,
)
from hazecast.operators.skew import skew_aware_join
from hazecast.settings import CITY, FIRST_YEAR, LAST_YEAR, Keys

SENSOR_YEAR: Keys = ("city", "sensor_id", "year")
_FILE_KEY = ("sensor_id", "year", "file_name")


def build_sensor_catalog(
    spark: SparkSession, sensors_by_city: Mapping[str, Iterable[int]]
) -> DataFrame:
    """Build a ``(city, sensor_id)`` catalog from a manually maintained mapping of cities to sensors."""
    pairs = [
        (city, sensor_id)
        for city, sensor_ids in sensors_by_city.items()
        for sensor_id in sensor_ids
    ]
    return spark.createDataFrame(pairs, "city string, sensor_id bigint")


def _distinct_city_sensors(catalog: DataFrame) -> DataFrame:
    return catalog.select("city", "sensor_id").distinct()


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Deduplicate city-sensor pairs, adding counts of occurrences, cities per sensor and sensors per city."""
    entries = catalog.groupBy("city", "sensor_id").agg(
        F.count("*").alias("times_listed")
    )
    cities_per_sensor = entries.groupBy("sensor_id").agg(F.count("*").alias("n_cities"))
    sensors_per_city = entries.groupBy("city").agg(F.count("*").alias("n_sensors"))
    joined = skew_aware_join(
        skew_aware_join(entries, cities_per_sensor, ["sensor_id"]),
        sensors_per_city,
        CITY,
    )
    return joined.select("city", "sensor_id", "times_listed", "n_cities", "n_sensors")


def _validate_year_range(first_year: int, last_year: int) -> None:
    if first_year > last_year:
        raise ValueError(
            f"the first year, {first_year}, is after the last, {last_year}"
        )


def expected_partitions(
    catalog: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return one row per catalog entry and year in the range, with its archive key ``prefix``."""
    _validate_year_range(first_year, last_year)
    sensor_years = _distinct_city_sensors(catalog).withColumn(
        "year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    )
    return sensor_years.withColumn(
        "prefix", archive_prefix(F.col("sensor_id"), F.col("year"))
    )


def _filter_data_objects(
    listing: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    _validate_year_range(first_year, last_year)
    parsed = listing.select("*", F.inline(F.array(key_fields(F.col("object_key")))))
    return parsed.filter(F.col("year").between(first_year, last_year))


def archive_scan(
    listing: DataFrame,
    catalog: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """List the archive objects for each city's sensors in a range of years.

    Downloads keep only the file name, so objects from different folders of a sensor-year can collide.
    The greatest key takes precedence and the others are marked ``overwritten``.
    """
    objects = _filter_data_objects(listing, first_year, last_year)
    file_stats = objects.groupBy(*_FILE_KEY).agg(
        F.max("object_key").alias("winner"), F.count("*").alias("copies")
    )
    joined = skew_aware_join(
        objects, file_stats.filter("copies > 1"), _FILE_KEY, "left"
    )
    is_overwritten = F.expr("coalesce(object_key < winner, false) AS overwritten")
    return skew_aware_join(
        joined.select(*objects.columns, is_overwritten),
        _distinct_city_sensors(catalog),
        ["sensor_id"],
    )


def build_download_plan(
    listing: DataFrame,
    catalog: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return one row per landing file, with its ``file_path``, path fields and source ``object_key``.

    The source is the greatest key among the ``n_listed`` objects that share the file name.
    """
    grouped = _filter_data_objects(listing, first_year, last_year).groupBy(*_FILE_KEY)
    deduplicated = grouped.agg(
        F.max("object_key").alias("object_key"), F.count("*").alias("n_listed")
    )
    path = landing_path(*map(F.col, ("city", *_FILE_KEY))).alias("file_path")
    return skew_aware_join(
        deduplicated, _distinct_city_sensors(catalog), ["sensor_id"]
    ).select(path, "city", *_FILE_KEY, "object_key", "n_listed")


def archive_file_counts(
    listing: DataFrame,
    catalog: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count archive files and bytes for every expected sensor-year, with 0 for empty partitions."""
    partition_stats = (
        _filter_data_objects(listing, first_year, last_year)
        .groupBy("sensor_id", "year")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    expected = expected_partitions(catalog, first_year, last_year)
    return skew_aware_join(
        expected, partition_stats, ["sensor_id", "year"], "left"
    ).fillna(0, ["n_files", "n_bytes"])


def missing_partitions(file_counts: DataFrame) -> DataFrame:
    """Return the expected sensor-years with no files, flagging sensors that have files in another year."""
    has_files = F.sum("n_files").over(Window.partitionBy("city", "sensor_id")) > 0
    missing = file_counts.withColumn("sensor_has_files", has_files).filter(
        "n_files = 0"
    )
    return missing.select(*SENSOR_YEAR, "prefix", "sensor_has_files")


def with_path_fields(files: DataFrame) -> DataFrame:
    """Add ``city``, ``sensor_id``, ``year`` and ``file_name``; null for paths outside the landing layout."""
    return files.select("*", F.inline(F.array(path_fields(F.col("file_path")))))
