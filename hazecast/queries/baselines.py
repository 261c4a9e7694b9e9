"""Queries for baseline forecasts and their error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import baselines
from hazecast.operators.cleaning import filter_parameter
from hazecast.operators.dataset import Dataset
from hazecast.operators.features import chronological_split
from hazecast.operators.filling import build_regular_series
from hazecast.operators.grid import filter_min_history
from hazecast.operators.metrics import error_metrics, model_order, observed_metrics
from hazecast.operators.resampling import daily_timelines
from hazecast.queries.series import load_pm25_dataset
from hazecast.session import materialize
from hazecast.settings import POLLUTANTS, DatasetSettings, Keys
from hazecast.sources.tables import read_table


def _compute_baseline_metrics(series: DataFrame, keys: Keys) -> DataFrame:
    return error_metrics(baselines.baseline_forecasts(series, keys), keys)


def persistence_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each test value as the previous value."""
    return baselines.persistence_forecast(
        load_pm25_dataset(spark, folder).fresh_series()
    ).drop("model", "imputed")


def moving_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 7-step and 30-step moving averages whose windows end at, and include, the target row."""
    return baselines.moving_average_forecast(
        load_pm25_dataset(spark, folder).fresh_series()
    ).drop("imputed")


def causal_moving_average_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages over preceding rows only, giving a baseline without target leakage."""
    return baselines.moving_average_forecast(
        load_pm25_dataset(spark, folder).fresh_series(), causal=True
    ).drop("imputed")


def mean_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each test value as the city's training mean."""
    return baselines.mean_forecast(load_pm25_dataset(spark, folder).series).drop(
        "model", "imputed"
    )


def compare_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the baselines' one-step-ahead test errors for each city, starting from raw readings."""
    dataset = load_pm25_dataset(spark, folder)
    metrics_df = _compute_baseline_metrics(dataset.series, dataset.keys)
    return metrics_df.select(
        "city", "model", model_order().alias("model_order"), "n", "mae", "rmse", "r2"
    )


def compare_baselines_by_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline metrics for four pollutants in every city, in a single scan of the readings."""
    dataset = Dataset(
        read_table(spark, folder, "readings"),
        ("city", "parameter"),
        DatasetSettings(POLLUTANTS),
    )
    return _compute_baseline_metrics(dataset.series, dataset.keys)


def compare_baselines_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline metrics per sensor instead of on the city mean."""
    dataset = Dataset(read_table(spark, folder, "readings"), ("city", "sensor_id"))
    return _compute_baseline_metrics(dataset.series, dataset.keys)


def compare_baselines_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline metrics on daily means, so the moving averages span 7 and 30 days."""
    timelines = filter_min_history(
        daily_timelines(filter_parameter(read_table(spark, folder, "readings")))
    )
    metrics_df = _compute_baseline_metrics(
        chronological_split(materialize(build_regular_series(timelines))),
        ("city", "n_rows"),
    )
    return metrics_df.selectExpr(
        "city", "model", "n_rows AS n_days", "n", "mae", "rmse", "r2"
    )


def moving_average_window_search(spark: SparkSession, folder: str) -> DataFrame:
    """Select each city's best moving-average window by validation error, and report every window's test error."""
    return baselines.search_windows(load_pm25_dataset(spark, folder).fresh_series())


def baseline_metrics_observed_only(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the baselines on observed values only, to show how much imputation understates their errors."""
    return observed_metrics(
        baselines.baseline_forecasts(load_pm25_dataset(spark, folder).series)
    )


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the baselines on five expanding-window folds per city to check that the comparison is stable."""
    return baselines.backtest(load_pm25_dataset(spark, folder).series).select(
        "city", "fold", "model", "last_ts", "n", "mae", "rmse"
    )
