"""Streaming jobs, backfilled from the stored tables in several batches with a restart after each batch."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.operators.catalog import SENSOR_YEAR
from hazecast.plans.ingest import FILE_KEY, ReadingsStore
from hazecast.session import new_scratch_path
from hazecast.sources.store import Table
from hazecast.sources.tables import read_table
from hazecast.streaming import errors, files, readings, training
from hazecast.streaming.runner import replay

_READINGS_PER_PARTITION = 100_000


def _backfill_table(
    table: Table,
    start_query: Callable[..., StreamingQuery],
    folder: str,
    deliveries: int,
) -> DataFrame:
    job = partial(start_query, table=table)
    replay(
        table.folder.spark,
        folder,
        "readings",
        "arrived_at",
        job,
        deliveries,
        readings.INPUT_COLUMNS,
    )
    return table.read().drop(*readings.STATE_COLUMNS)


def stream_file_ingest(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Ingest archive files as they arrive, and return the selected object and stored row counts per file name."""
    dest = new_scratch_path(spark, "stream")
    catalog = read_table(spark, folder, "city_sensors")
    job = partial(files.keep_readings_store, catalog=catalog, dest=dest)
    replay(spark, folder, "archive_objects", "modified_at", job, deliveries)
    store = ReadingsStore(spark, dest)
    row_counts = (
        store.readings.read()
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(parameter = 'pm25') AS n_pm25"),
        )
    )
    file_stats = (
        store.files.read()
        .join(row_counts, list(FILE_KEY), "left")
        .fillna(0, ["n_rows", "n_pm25"])
    )
    return file_stats.select(
        *SENSOR_YEAR, "file_name", "object_key", "status", "n_rows", "n_pm25"
    )


def stream_city_means(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Incrementally update the mean per city and timestamp, including late-arriving readings.

    Partitions are sized by data volume: either several days per partition or several partitions per day.
    """
    size_exprs = (
        "count(*) + 1",
        "coalesce(datediff(max(arrived_at), min(arrived_at)), 0) + 1",
    )
    n_readings, n_days = (
        read_table(spark, folder, "readings").selectExpr(*size_exprs).first()
    )
    partitions_per_day = n_readings / _READINGS_PER_PARTITION / n_days
    table = readings.city_means_table(
        spark,
        new_scratch_path(spark, "stream"),
        math.ceil(1 / partitions_per_day),
        math.ceil(partitions_per_day),
    )
    return _backfill_table(table, readings.keep_city_means, folder, deliveries)


def stream_history_gate(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Track when each city first reached the minimum history required for training."""
    table = readings.history_gate_table(spark, new_scratch_path(spark, "stream"))
    return _backfill_table(table, readings.keep_history_gate, folder, deliveries)


def stream_next_baselines(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Maintain one-step-ahead persistence and moving-average forecasts for each city."""
    table = readings.next_baselines_table(spark, new_scratch_path(spark, "stream"))
    return _backfill_table(table, readings.keep_next_baselines, folder, deliveries)


def stream_error_metrics(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Update each model's running error metrics and bias as scored forecasts arrive."""
    table = errors.running_errors_table(spark, new_scratch_path(spark, "stream"))
    replay(
        spark,
        folder,
        "saved_forecasts",
        "ts",
        lambda stream: errors.keep_running_errors(stream, table),
        deliveries,
    )
    return table.read()


def stream_training_progress(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Track each run's latest epoch, losses, throughput and early-stopping patience used as epochs are logged."""
    table = training.training_progress_table(spark, new_scratch_path(spark, "stream"))
    job = partial(
        training.keep_training_progress,
        table=table,
        runs=read_table(spark, folder, "saved_runs"),
    )
    replay(spark, folder, "saved_epochs", "epoch", job, deliveries)
    return table.read()
