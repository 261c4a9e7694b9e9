"""Queries that serve and monitor model checkpoints, each using the scaler it was trained with."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.plans import serving
from hazecast.plans.checkpoints import CheckpointStore, Runs
from hazecast.plans.forecast_run import ForecastRun
from hazecast.queries.archive import unpack_landed_files
from hazecast.queries.series import load_pm25_dataset
from hazecast.session import run_concurrently, new_scratch_path
from hazecast.sources.archive import TableArchive
from hazecast.sources.tables import ensure_min_parallelism, read_table


def _load_saved_runs(spark: SparkSession, folder: str) -> Runs:
    runs, tensors, scalers = (
        read_table(spark, folder, f"saved_{name}")
        for name in ("runs", "weights", "scalers")
    )
    return Runs(runs, tensors).with_scalers(scalers)


def _build_checkpoint_store(
    spark: SparkSession, folder: str, dest: str
) -> CheckpointStore:
    store = CheckpointStore(spark, f"{dest}/checkpoints")
    store.model_save(_load_saved_runs(spark, folder))
    return store


def checkpoint_forecast(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Save each city's latest run as its checkpoint and use it to forecast the next value."""
    dataset, dest = load_pm25_dataset(spark, folder), dest or new_scratch_path(
        spark, "forecasts"
    )
    store, _ = run_concurrently(
        spark, lambda: _build_checkpoint_store(spark, folder, dest), dataset.prepare
    )
    return serving.forecast_from_checkpoints(dataset, store, dest)


def checkpoint_monitor(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Report each run's errors while it was its city's latest, and the data drift since its training."""
    dataset, dest = load_pm25_dataset(spark, folder), dest or new_scratch_path(
        spark, "monitor"
    )
    registered_runs, _ = run_concurrently(
        spark,
        lambda: _build_checkpoint_store(spark, folder, dest).registered(),
        dataset.prepare,
    )
    return serving.backfill_forecasts(dataset, registered_runs, dest)


def checkpoint_registry(
    spark: SparkSession,
    folder: str,
    dest: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Register the runs saved before ``cutoff``, then the rest, and list all runs with their serving periods."""
    saved_runs = _load_saved_runs(spark, folder)
    store = CheckpointStore(spark, dest or new_scratch_path(spark, "checkpoints"))
    is_before_cutoff = F.col("saved_at") < F.lit(cutoff).cast("timestamp_ntz")
    for condition in (is_before_cutoff, ~is_before_cutoff):
        store.model_save(replace(saved_runs, runs=saved_runs.runs.filter(condition)))
    return serving.describe_runs(store, store.registered())


def lstm_input_importance(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Measure the increase in each checkpoint's validation error when one feature or one lag is masked."""
    dest = dest or new_scratch_path(spark, "importance")
    return serving.report_input_importance(
        load_pm25_dataset(spark, folder),
        _build_checkpoint_store(spark, folder, dest),
        dest,
    )


def checkpoint_promotion(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Retrain each checkpoint, keep the version with the lower validation error, then test it and forecast with it."""
    dataset = load_pm25_dataset(spark, folder)
    dest = dest or new_scratch_path(spark, "promotion")
    store = _build_checkpoint_store(spark, folder, dest)
    decisions = serving.promote_retrained(dataset, store, dest)
    _, networks = serving.usable_networks(store.load(), dataset.settings)
    forecasts = serving.next_values(dataset.series, networks, dataset.settings)
    return (
        decisions.join(
            networks.selectExpr("city", "scaler['log_value'].mean AS log_mean"), "city"
        )
        .join(
            serving.split_errors(dataset, networks, "test").selectExpr(
                "city", "mae AS test_mae"
            ),
            "city",
            "left",
        )
        .join(forecasts.select("city", "prediction"), "city", "left")
    )


def archive_to_forecast_refresh(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Run the recurring forecast pipeline twice: on the landed files, then after merging in the archive."""
    dest = dest or new_scratch_path(spark, "refresh")
    _build_checkpoint_store(spark, folder, dest)
    forecast_run = ForecastRun(spark, dest, f"{dest}/checkpoints")
    dest_folder = Folder(spark, dest)
    if not dest_folder.has("_FIRST_PASS"):
        unpack_landed_files(spark, folder, dest)
        forecast_run.from_landed_files(1)
        dest_folder.mark("_FIRST_PASS")
    archive = TableArchive(
        ensure_min_parallelism(read_table(spark, folder, "archive_objects"))
    )
    forecast_run.from_archive(archive, read_table(spark, folder, "city_sensors"), 2)

    series_stats = (
        forecast_run.series.read()
        .groupBy("city")
        .agg(F.count("*").alias("n_rows"), F.avg("value").alias("mean_value"))
    )
    return (
        forecast_run.forecasts.read()
        .join(series_stats, "city", "left")
        .selectExpr(
            *("city", "ts", "run_id", "last_pass", "last_value", "prediction"),
            "IF(first_pass = 1, first_prediction, NULL) AS first_prediction",
            *("actual", "coalesce(n_rows, 0) AS n_series_rows", "mean_value"),
        )
    )
