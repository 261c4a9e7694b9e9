"""Clean raw readings and aggregate them to one mean per series and timestamp."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numbers import finite_or_null
from hazecast.functions.times import parse_utc, week_number
from hazecast.settings import CITY, PM25, Keys


def _normalize_names(names: str | Collection[str]) -> list[str]:
    return [names] if isinstance(names, str) else sorted(set(names))


def create_cities_df(spark: SparkSession, cities: Collection[str]) -> DataFrame:
    """Create a single-column DataFrame of the given cities."""
    names = F.lit(_normalize_names(cities)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names).alias("city"))


def filter_cities(df: DataFrame, cities: Collection[str] | None) -> DataFrame:
    """Filter to the given cities, or keep all rows if ``cities`` is ``None``."""
    return (
        df
        if cities is None
        else df.filter(F.col("city").isin(_normalize_names(cities)))
    )


def is_parameter(parameter: str | Sequence[str]) -> Column:
    """Return a predicate that matches pollutant names exactly, including case and whitespace."""
    return F.col("parameter").isin(_normalize_names(parameter))


def filter_parameter(
    readings: DataFrame, parameter: str | Sequence[str] = PM25
) -> DataFrame:
    """Filter readings to one or more pollutants."""
    return readings.filter(is_parameter(parameter))


def with_utc_time(readings: DataFrame, text: Column) -> DataFrame:
    """Add ``ts``, the UTC timestamp parsed from ``text``, or null if it is invalid."""
    # Catalyst inlines a plain expression into every downstream filter on it. Wrapping it in a
    # generator ensures the string is parsed only once per row.
    return readings.withColumn("ts", F.explode(F.array(parse_utc(text))))


def drop_invalid_timestamps(readings: DataFrame) -> DataFrame:
    """Add ``ts`` and drop rows without a valid timestamp."""
    return with_utc_time(readings, F.col("datetime")).filter(F.col("ts").isNotNull())


def clean_readings(
    readings: DataFrame, parameter: str | Sequence[str] = PM25
) -> DataFrame:
    """Return a pollutant's readings with valid timestamps, adding ``ts`` and setting non-finite values to null."""
    return drop_invalid_timestamps(filter_parameter(readings, parameter)).withColumn(
        "value", finite_or_null("value")
    )


def _aggregate_by_raw_timestamp(
    readings: DataFrame, keys: Keys, tasks: int | None
) -> DataFrame:
    value = finite_or_null("value")
    group_cols = [*keys, "datetime"]
    if tasks:
        # By default, Spark pre-aggregates each whole input split, however many rows it decompresses to.
        # Salting the key with the split ID keeps a hot timestamp string spread across many tasks.
        readings = readings.select(
            *group_cols, "value", F.spark_partition_id().alias("_split")
        )
        group_cols.append("_split")
        readings = readings.repartition(tasks, *group_cols)
    partial_sums = readings.groupBy(*group_cols).agg(
        F.count("*").alias("n_readings"),
        F.count(value).alias("n_values"),
        F.sum(value).alias("total"),
    )
    return with_utc_time(partial_sums, F.col("datetime")).drop("datetime", "_split")


def aggregate_readings(
    readings: DataFrame, keys: Keys = CITY, tasks: int | None = None
) -> DataFrame:
    """Pre-aggregate raw readings into partial sums: ``(keys, ts, n_readings, n_values, total)``.

    Rows are grouped by the raw timestamp string before parsing, so a string shared by many sensors is
    parsed once. A timestamp written in several formats yields several rows, which :func:`merge_totals` merges.
    If ``tasks`` is set, rows are distributed evenly over that many tasks, regardless of input split size.
    """
    return _aggregate_by_raw_timestamp(readings, keys, tasks).filter(
        F.col("ts").isNotNull()
    )


def merge_totals(
    totals: DataFrame, keys: Keys = CITY, tasks: int | None = None
) -> DataFrame:
    """Merge partial sums into *instants*: ``(keys, week, ts, value, n_readings, n_values)``.

    The result is partitioned by series and ``week``, the granularity of downstream gap detection,
    so a long or dense series is spread over many tasks. Unless ``tasks`` is set, Spark sizes
    partitions by compressed bytes, which is a poor estimate of memory usage.
    """
    weekly = totals.withColumn("week", week_number(F.col("ts")))
    repartitioned = (
        weekly.repartition(tasks, *keys, "week")
        if tasks
        else weekly.repartition(*keys, "week")
    )
    return repartitioned.groupBy(*keys, "week", "ts").agg(
        F.try_divide(F.sum("total"), F.sum("n_values")).alias("value"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_values").alias("n_values"),
    )


def mean_by_timestamp(
    readings: DataFrame, keys: Keys = CITY, tasks: int | None = None
) -> DataFrame:
    """Compute the unweighted mean of all finite values for each series and valid timestamp.

    Duplicates and error codes are included. A timestamp with no finite values is kept with a null mean.
    """
    return merge_totals(aggregate_readings(readings, keys, tasks), keys, tasks)
