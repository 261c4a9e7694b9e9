"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "city_sensors": "city string, sensor_id bigint",
    "archive_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz, content binary",
    "landed_files": "file_path string, modified_at timestamp_ntz, content binary",
    "readings": (
        "city string, sensor_id bigint, year int, site string, datetime string, parameter string, "
        "units string, value double, arrived_at timestamp_ntz"
    ),
    "saved_runs": (
        "run_id bigint, city string, saved_at timestamp_ntz, hidden_size int, num_layers int, "
        "dropout double, batch_size int, learning_rate double, max_epochs int, train_samples bigint"
    ),
    "saved_weights": "run_id bigint, tensor_name string, shape array<int>, weights array<float>",
    "saved_epochs": "run_id bigint, epoch int, train_loss double, val_loss double, seconds double",
    "saved_forecasts": "run_id bigint, model string, ts timestamp_ntz, actual double, prediction double",
    "saved_scalers": "run_id bigint, feature string, mean double, scale double",
}


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    A scan that already has enough splits, as any large table does, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
