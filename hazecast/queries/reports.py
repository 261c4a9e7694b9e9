"""Reporting queries over saved runs and the checkpoint store."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models.saved import get_latest_runs
from hazecast.operators import losses, metrics, residuals
from hazecast.operators.skew import skew_aware_join
from hazecast.plans import reports
from hazecast.plans.checkpoints import CITY_RUN_KEY, CheckpointStore, Runs
from hazecast.session import materialize, run_concurrently, new_scratch_path
from hazecast.settings import Keys
from hazecast.sources.tables import read_table

RUN: Keys = ("run_id",)


def _read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_forecasts")


def _read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_runs")


def _compute_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return error_metrics(spark, folder).join(
        get_latest_runs(_read_runs(spark, folder)).select(*CITY_RUN_KEY), "run_id"
    )


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Return the early-stopping epoch and the best epoch for each logged run."""
    return losses.early_stopping(read_table(spark, folder, "saved_epochs"), RUN)


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's loss curves, with training throughput and the running minimum validation loss."""
    runs = _read_runs(spark, folder).select("run_id", "city", "train_samples")
    history = losses.training_history(
        skew_aware_join(read_table(spark, folder, "saved_epochs"), runs, RUN, "left"),
        RUN,
    )
    return history.select(
        "run_id",
        "epoch",
        "city",
        "train_loss",
        "val_loss",
        "seconds",
        "samples_per_second",
        "best_val_loss",
    )


def error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE and R-squared per run and model."""
    return metrics.error_metrics(_read_forecasts(spark, folder), RUN)


def improvement_over_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's percentage reduction in MAE and RMSE relative to the persistence baseline."""
    return reports.gains_over_persistence(error_metrics(spark, folder), RUN)


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Select each run's best model by MAE and, separately, by RMSE."""
    return metrics.select_best_model(error_metrics(spark, folder), RUN)


def comparison_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's model comparison table, formatted for display."""
    return metrics.comparison_table(error_metrics(spark, folder), RUN)


def metric_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each model's MAE and RMSE to long format for bar charts."""
    return metrics.unpivot_metrics(error_metrics(spark, folder), RUN)


def model_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run's LSTM outperformed the persistence baseline."""
    comparison = metrics.compare_to_baseline(error_metrics(spark, folder), RUN)
    return (
        _read_runs(spark, folder)
        .select("run_id", "city")
        .join(comparison, "run_id", "right")
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run: best models, plus the LSTM's baseline comparison and residual statistics."""
    return reports.run_summary(_read_forecasts(spark, folder), RUN)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models across each city's latest run by win count and median MAE gain over persistence."""
    return metrics.leaderboard(_compute_latest_metrics(spark, folder), RUN).selectExpr(
        "model",
        "n_series AS n_cities",
        "mae_wins",
        "rmse_wins",
        "n_beats_persistence",
        "median_mae_gain_pct",
    )


def lstm_prediction_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 1,000 actual and predicted values of each run's LSTM for plotting."""
    return residuals.prediction_head(_read_forecasts(spark, folder), RUN)


def prediction_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each run's forecasts to a common length of at most 1,000 steps, aligned by position."""
    return residuals.common_prediction_head(_read_forecasts(spark, folder), RUN)


def prediction_overlay_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts at the timestamps common to all models of a run, so that steps are aligned in time."""
    return residuals.predictions_at_common_timestamps(
        _read_forecasts(spark, folder), RUN
    )


def residual_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each residual with its time step and predicted value."""
    return residuals.residual_series(_read_forecasts(spark, folder), RUN)


def residual_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias, spread, minimum and maximum of each model's residuals."""
    return residuals.residual_stats(_read_forecasts(spark, folder), RUN)


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's residuals in 30 equal-width bins spanning that model's residual range."""
    return residuals.residual_histogram(_read_forecasts(spark, folder), RUN)


def residual_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the quartiles, whiskers and outliers of each model's residuals."""
    return residuals.residual_boxplot(_read_forecasts(spark, folder), RUN)


def residual_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residuals outside each model's box plot whiskers, with their timestamps."""
    return residuals.residual_outliers(_read_forecasts(spark, folder), RUN)


def overlay_residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms over only the steps in :func:`prediction_overlay`, so models have equal sample sizes."""
    return residuals.residual_histogram(
        materialize(prediction_overlay(spark, folder)), RUN
    )


def overlay_residual_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics over only the steps in :func:`prediction_overlay`."""
    return residuals.residual_boxplot(
        materialize(prediction_overlay(spark, folder)), RUN
    )


def approx_residual_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's residual quantiles across all runs, for use as rough prediction intervals."""
    return residuals.approx_residual_quantiles(_read_forecasts(spark, folder))


def report_export(
    spark: SparkSession,
    folder: str,
    dest: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the nine reports for each city's latest run, then read them back and return their row counts."""
    saved_runs = Runs.from_tables(spark, folder)
    tables = reports.write_reports(
        saved_runs, dest or new_scratch_path(spark, "reports"), file_format=file_format
    )
    report_dfs = run_concurrently(spark, *[table.read for table in tables.values()])
    labelled_dfs = [
        df.select("city", F.lit(name).alias("report"))
        for name, df in zip(tables, report_dfs)
    ]
    row_counts = reduce(DataFrame.union, labelled_dfs).groupBy("city", "report").count()
    expected_reports = get_latest_runs(saved_runs.runs).withColumn(
        "report", F.explode(F.lit(list(tables)))
    )
    return expected_reports.join(row_counts, ["city", "report"], "left").selectExpr(
        "city", "report", "run_id", "coalesce(count, 0) AS n_rows"
    )


def checkpoint_save(
    spark: SparkSession,
    folder: str,
    dest: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Save the runs from before ``cutoff``, merge in the remaining runs, and summarize each city's checkpoint."""
    saved = Runs.from_tables(spark, folder)
    store = CheckpointStore(spark, dest or new_scratch_path(spark, "checkpoints"))
    is_before_cutoff = F.col("saved_at") < F.lit(cutoff).cast("timestamp_ntz")
    for predicate in (is_before_cutoff, ~is_before_cutoff):
        store.model_save(replace(saved, runs=saved.runs.filter(predicate)))

    checkpoints = store.load()
    aggregations = [
        (
            checkpoints.tensors,
            ["count(*) AS n_tensors", "sum(size(weights)) AS n_parameters"],
        ),
        (checkpoints.epochs, ["count(*) AS n_epochs"]),
        (checkpoints.forecasts, ["count(*) AS n_forecasts"]),
        (store.metrics.read(), ["count(*) AS n_models"]),
    ]
    report = (
        store.runs.read()
        .filter("service_until IS NULL")
        .select("city", "run_id", "saved_at", "replaced_run_id")
    )
    for df, agg_exprs in aggregations:
        report = report.join(
            df.groupBy("city").agg(*map(F.expr, agg_exprs)), "city", "left"
        )
    return report.fillna(
        0, ["n_tensors", "n_parameters", "n_epochs", "n_forecasts", "n_models"]
    )


def checkpoint_lookup(
    spark: SparkSession,
    folder: str,
    dest: str | None = None,
    names: tuple[str, ...] = ("LSTM", "RMSE", "MAPE"),
) -> DataFrame:
    """Store the latest runs' metrics, then look up the model or metric ``names`` for each city in the catalog."""
    store = CheckpointStore(spark, dest or new_scratch_path(spark, "checkpoints"))
    store.metrics.replace(
        _compute_latest_metrics(spark, folder), _read_runs(spark, folder)
    )
    cities = read_table(spark, folder, "city_sensors")
    matches = store.lookup_many(
        cities.select("city", F.explode(F.lit(list(names))).alias("requested"))
    )
    return matches.select("city", "requested", "model", "metric", "run_id", "value")
