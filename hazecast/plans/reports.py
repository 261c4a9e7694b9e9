"""Build the report tables for a run's charts and write them by city for use in any plotting tool."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.models.saved import get_latest_runs
from hazecast.operators import losses, metrics, residuals
from hazecast.operators.cleaning import filter_cities
from hazecast.plans.checkpoints import CITY_RUN_KEY, Runs, filter_by_runs
from hazecast.session import materialize, run_concurrently
from hazecast.settings import Keys
from hazecast.sources.store import Table, write_tables


def gains_over_persistence(metrics_df: DataFrame, keys: Keys) -> DataFrame:
    gains = metrics.improvement_over_baseline(metrics_df, keys).filter(
        F.col("model") != metrics.PERSISTENCE
    )
    return gains.select(*keys, "model", "mae_gain_pct", "rmse_gain_pct")


def build_reports(
    epochs: DataFrame, forecasts: DataFrame, keys: Keys
) -> dict[str, DataFrame]:
    """Build the nine report DataFrames, keyed by report name."""
    metrics_df = materialize(metrics.error_metrics(forecasts, keys))
    builders = {
        "training_history": lambda: losses.training_history(epochs, keys),
        "lstm_prediction_head": lambda: residuals.prediction_head(forecasts, keys),
        "comparison_table": lambda: metrics.comparison_table(metrics_df, keys),
        "metric_bars": lambda: metrics.unpivot_metrics(metrics_df, keys),
        "prediction_overlay": lambda: residuals.common_prediction_head(forecasts, keys),
        "residual_series": lambda: residuals.residual_series(forecasts, keys),
        "residual_histogram": lambda: residuals.residual_histogram(forecasts, keys),
        "residual_boxplot": lambda: residuals.residual_boxplot(forecasts, keys),
        "improvement_over_persistence": lambda: gains_over_persistence(
            metrics_df, keys
        ),
    }
    return dict(
        zip(builders, run_concurrently(forecasts.sparkSession, *builders.values()))
    )


def write_reports(
    saved_runs: Runs,
    dest: str,
    cities: Collection[str] | None = None,
    file_format: str = "parquet",
) -> dict[str, Table]:
    """Write the reports for each city's latest run as ``parquet``, ``orc``, ``json`` or ``csv``.

    Existing reports for those cities are overwritten, even if the latest run produces no rows.
    """
    latest_runs = materialize(get_latest_runs(filter_cities(saved_runs.runs, cities)))
    forecasts = materialize(filter_by_runs(saved_runs.forecasts, latest_runs))
    reports = build_reports(
        filter_by_runs(saved_runs.epochs, latest_runs, "train_samples"),
        forecasts,
        CITY_RUN_KEY,
    )
    if file_format == "csv":
        reports["residual_boxplot"] = reports["residual_boxplot"].withColumn(
            "outliers", F.to_json("outliers")
        )
    return write_tables(
        Folder(latest_runs.sparkSession, dest),
        reports,
        latest_runs,
        file_format=file_format,
    )


def run_summary(forecasts: DataFrame, keys: Keys) -> DataFrame:
    """Summarize each run: best models, plus the network's errors, baseline comparison and residual statistics."""
    metrics_df = materialize(metrics.error_metrics(forecasts, keys))
    best_model_exprs = [
        f"max(IF(metric = '{name}', model, NULL)) AS best_{name.lower()}_model"
        for name in ("MAE", "RMSE")
    ]
    best_models = (
        metrics.select_best_model(metrics_df, keys)
        .groupBy(*keys)
        .agg(*map(F.expr, best_model_exprs))
    )
    residual_stats = residuals.residual_stats(
        forecasts.filter(F.col("model") == metrics.NETWORK_MODEL), keys
    ).drop("model")
    return (
        metrics.compare_to_baseline(metrics_df, keys)
        .join(best_models, list(keys))
        .join(residual_stats, list(keys))
    )
