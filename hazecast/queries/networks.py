"""Queries that validate saved networks and use them to score current data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models import saved, scoring
from hazecast.operators import metrics
from hazecast.operators.baselines import baseline_forecasts, union_forecasts
from hazecast.operators.dataset import Dataset
from hazecast.operators.losses import epoch_loss
from hazecast.plans import saved_networks
from hazecast.queries.series import load_pm25_dataset
from hazecast.session import new_scratch_path
from hazecast.settings import DEFAULT_TRAINING, TOLERANCE
from hazecast.sources.tables import read_table


def _read_runs_and_tensors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "saved_runs"), read_table(
        spark, folder, "saved_weights"
    )


def _load_dataset_and_networks(
    spark: SparkSession, folder: str
) -> tuple[Dataset, DataFrame]:
    dataset = load_pm25_dataset(spark, folder)
    networks, _ = saved_networks.load_networks(
        dataset, *_read_runs_and_tensors(spark, folder)
    )
    return dataset, networks


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every saved network against its architecture and flag the current one for each city."""
    summary = saved.model_summary(*_read_runs_and_tensors(spark, folder))
    return summary.select(
        "run_id",
        "city",
        "hidden_size",
        "num_layers",
        "n_tensors",
        "n_parameters",
        "loadable",
        "is_current",
    )


def lstm_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every sample with its city's saved network, in scaled units."""
    dataset, networks = _load_dataset_and_networks(spark, folder)
    return scoring.lstm_predict(dataset.chunks(), networks, keeps=["run_id"]).drop(
        "sample_idx"
    )


def lstm_test_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved network's test forecasts and the actual values, in original units."""
    return scoring.network_forecasts(
        *_load_dataset_and_networks(spark, folder), keeps=["run_id"]
    ).drop("model")


def validation_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved network's validation loss on current data, using its run's batch size."""
    dataset, networks = _load_dataset_and_networks(spark, folder)
    predictions = scoring.lstm_predict(
        dataset.chunks("val"), networks, keeps=["run_id", "batch_size"]
    )
    batch_size = F.expr(
        f"IF(batch_size >= 1, batch_size, {DEFAULT_TRAINING.batch_size})"
    )
    return epoch_loss(
        predictions.withColumn("batch_size", batch_size), ["city", "run_id"]
    )


def evaluate_saved_model(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Evaluate each saved network on its city's held-out test period and return the stored metrics."""
    dest = dest or new_scratch_path(spark, "evaluation")
    tables = saved_networks.evaluate_model(
        load_pm25_dataset(spark, folder), *_read_runs_and_tensors(spark, folder), dest
    )
    return tables["metrics"].read().drop("model")


def saved_model_vs_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each saved network with the four baselines on the same test timestamps."""
    dataset, networks = _load_dataset_and_networks(spark, folder)
    forecasts = union_forecasts(
        scoring.network_forecasts(dataset, networks), baseline_forecasts(dataset.series)
    )
    comparison = metrics.improvement_over_baseline(
        metrics.error_metrics(metrics.filter_common_timestamps(forecasts))
    )
    mae_gain = F.when(F.col("baseline_mae") >= TOLERANCE, F.col("mae_gain_pct")).alias(
        "mae_gain_pct"
    )
    return comparison.select(
        "city",
        "model",
        metrics.model_order().alias("model_order"),
        "n",
        "mae",
        "rmse",
        "r2",
        mae_gain,
    )


def next_step_forecast(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Forecast each city's next unobserved value, add it to the forecast table and return the table's rows."""
    dest = dest or new_scratch_path(spark, "forecasts")
    return saved_networks.forecast_next_step(
        load_pm25_dataset(spark, folder), *_read_runs_and_tensors(spark, folder), dest
    ).read()


def recursive_forecast(spark: SparkSession, folder: str, steps: int = 24) -> DataFrame:
    """Forecast ``steps`` values past the end of each series, feeding each prediction back in as input."""
    return scoring.forecast_ahead(
        *_load_dataset_and_networks(spark, folder), steps, ["run_id"]
    ).drop("last_value")


def lstm_fine_tune(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Fine-tune each saved network for one epoch on current data and report validation loss before and after."""
    dest = dest or new_scratch_path(spark, "tuning")
    tuning_results = saved_networks.refresh_networks(
        load_pm25_dataset(spark, folder), *_read_runs_and_tensors(spark, folder), dest
    )
    return tuning_results.select(
        "city", "run_id", "n_updates", "train_loss", "val_loss_before", "val_loss_after"
    )
