"""Data preparation jobs that audit data quality and write series, scalers and samples."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.operators.cleaning import filter_parameter
from hazecast.operators.dataset import Dataset
from hazecast.operators.features import SPLITS, explode_scaler
from hazecast.operators.profiles import (
    classify_readings,
    history_status,
    sensor_quality,
)
from hazecast.operators.sequences import sliding_sequences
from hazecast.session import OPEN_FOLDERS, materialize, parallelism, run_concurrently
from hazecast.settings import CHUNK_SIZE, DEFAULT_DATASET, PM25, DatasetSettings
from hazecast.sources.store import Table, write_tables

_CHUNKS_PER_FILE = 256


def audit_readings(readings: DataFrame, dest: str, parameter: str = PM25) -> DataFrame:
    """Return a per-sensor quality report of all readings and write those with invalid timestamps to ``<dest>/bad_times``."""
    spark = readings.sparkSession
    classified = classify_readings(filter_parameter(readings, parameter), parameter)
    report, bad_times = run_concurrently(
        spark,
        lambda: materialize(sensor_quality(classify_readings(readings, parameter))),
        lambda: materialize(
            classified.filter("quality = 'bad_time'").select(*readings.columns)
        ),
    )
    Table.bucketed(Folder(spark, dest) / "bad_times", readings.schema, "city").upsert(
        bad_times, ["city"], report
    )
    return report


def _repartition_chunks(dataset: Dataset, bucket: Column | None = None) -> DataFrame:
    """Repartition and sort the chunks for writing, before expanding them into samples makes them 24x larger.

    Each task gets few enough output partitions to write them concurrently, which avoids sorting the samples again.
    """
    n_series, n_rows = dataset.lines.axes.selectExpr(
        "count(*)", "coalesce(sum(n_rows), 0)"
    ).first()
    partition_cols, n_output_partitions = (
        (["city", "split"], n_series * len(SPLITS)) if bucket is None else ([bucket], 0)
    )
    estimated_tasks = max(
        2 * n_output_partitions / OPEN_FOLDERS, n_rows / (CHUNK_SIZE * _CHUNKS_PER_FILE)
    )
    n_tasks = parallelism(dataset.readings.sparkSession, estimated_tasks)
    file_index = F.expr(f"chunk DIV {_CHUNKS_PER_FILE}")
    return (
        dataset.chunks()
        .repartition(n_tasks, *partition_cols, file_index)
        .sortWithinPartitions(*partition_cols, "city", "split", "chunk")
    )


def prepare_dataset(
    readings: DataFrame,
    dest: str,
    cities: Collection[str] | None = None,
    settings: DatasetSettings = DEFAULT_DATASET,
    packed: bool = False,
) -> dict[str, Table]:
    """Write each city's ``series``, ``scaler`` and ``sequences`` under ``dest``, and return the tables.

    If ``packed`` is true, ``sequence_chunks`` is written instead of ``sequences``. It stores the same samples
    without their overlap, and :func:`~hazecast.operators.sequences.sliding_sequences` expands it. Cities that
    cannot be forecast are listed in ``rejected`` with the reason and do not block the other cities.
    """
    folder = Folder(readings.sparkSession, dest)
    dataset = Dataset(readings, settings=settings).for_cities(cities)
    series, members = run_concurrently(
        folder.spark, lambda: dataset.series, lambda: dataset.members
    )
    city_outputs = {
        "series": series.select("city", "ts", "idx", "value", "imputed", "split"),
        "scaler": explode_scaler(dataset.scaler),
        "rejected": history_status(dataset).filter("status != 'ok'"),
    }

    city_splits = members.withColumn("split", F.explode(F.lit(list(SPLITS))))
    table_name, to_samples = (
        ("sequence_chunks", lambda chunks: chunks)
        if packed
        else ("sequences", sliding_sequences)
    )
    samples_table = Table(
        folder / table_name, to_samples(dataset.chunks()).schema, city_splits.columns
    )
    samples = to_samples(
        _repartition_chunks(dataset, samples_table.bucket(city_splits))
    )
    tables, _ = run_concurrently(
        folder.spark,
        lambda: write_tables(
            folder, city_outputs, members, bucketed=("scaler", "rejected")
        ),
        lambda: samples_table.replace(samples, city_splits, arranged=True),
    )
    return tables | {table_name: samples_table}
