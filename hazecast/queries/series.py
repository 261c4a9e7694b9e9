"""Queries that transform raw readings into regular time series, features and model samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import (
    cleaning,
    features,
    filling,
    grid,
    profiles,
    resampling,
    sequences,
)
from hazecast.operators.dataset import Dataset
from hazecast.operators.features import FEATURES
from hazecast.operators.resampling import COVARIATES
from hazecast.operators.skew import top_n_per_group
from hazecast.plans import preparation
from hazecast.plans.series_store import SeriesStore
from hazecast.session import new_scratch_path
from hazecast.settings import CITY
from hazecast.sources.tables import ensure_min_parallelism, read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def load_pm25_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Load the default dataset, with one ``pm25`` series per city."""
    return Dataset(_readings(spark, folder))


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List the years each sensor has data for, with sensor and row counts per city."""
    return profiles.sensor_coverage(_readings(spark, folder))


def sensor_quality_report(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Count each sensor's rows dropped by cleaning, missing values, error codes, duplicates and late arrivals."""
    return preparation.audit_readings(
        _readings(spark, folder), dest or new_scratch_path(spark, "audit")
    )


def approx_readings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct timestamp count and the typical and high values per city and pollutant."""
    return profiles.approx_readings_profile(
        ensure_min_parallelism(_readings(spark, folder))
    )


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PM2.5 readings that have a valid timestamp, normalized to UTC."""
    return cleaning.clean_readings(
        ensure_min_parallelism(_readings(spark, folder))
    ).select("city", "sensor_id", "ts", "value")


def readings_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` cleaned readings for each city."""
    return top_n_per_group(
        clean_readings(spark, folder),
        CITY,
        ["ts", "sensor_id", F.asc_nulls_last("value")],
        n,
        "position",
    )


def city_instant_means(spark: SparkSession, folder: str) -> DataFrame:
    """Average readings across sensors per city and timestamp, with reading, non-null value and sensor counts."""
    return (
        clean_readings(spark, folder)
        .groupBy("city", "ts")
        .agg(
            F.avg("value").alias("value"),
            F.count("*").alias("n_readings"),
            F.count("value").alias("n_values"),
            F.count_distinct("sensor_id").alias("n_sensors"),
        )
    )


def history_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each city in the catalog or readings has enough history to forecast, with the reason if not."""
    return profiles.history_status(
        load_pm25_dataset(spark, folder), read_table(spark, folder, "city_sensors")
    )


def detect_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each city's frequency (hourly or daily) from the median interval between timestamps."""
    return grid.detect_frequency(load_pm25_dataset(spark, folder).lines)


def grid_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each city's means to its complete time grid, leaving gaps unfilled."""
    return grid.align_to_grid(load_pm25_dataset(spark, folder).lines).select(
        "city", "ts", grid.frequency_code(), "has_instant", "value"
    )


def regular_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build one gap-filled hourly or daily PM2.5 series per city."""
    return filling.build_regular_series(load_pm25_dataset(spark, folder).lines).select(
        "city", "ts", "idx", "value", "imputed"
    )


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each city's row count after each preparation stage, and the time range covered."""
    return profiles.series_profile(load_pm25_dataset(spark, folder)).withColumnRenamed(
        "n_selected", "n_pm25"
    )


def off_grid_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count each city's readings that are dropped because their timestamps do not align with its time grid."""
    return profiles.count_off_grid_readings(load_pm25_dataset(spark, folder))


def gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each run of consecutive imputed rows, showing when outages occurred and how long they lasted."""
    return filling.find_gap_runs(load_pm25_dataset(spark, folder).lines)


def hourly_bucket_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample readings to hourly means, so that readings between full hours are included rather than dropped."""
    timelines = grid.filter_min_history(
        resampling.hourly_timelines(cleaning.filter_parameter(_readings(spark, folder)))
    )
    series_with_counts = filling.build_regular_series(timelines).join(
        timelines.instants.select("city", "ts", "n_values"), ["city", "ts"], "left"
    )
    return series_with_counts.selectExpr(
        "city", "ts", "value", "imputed", "coalesce(n_values, 0) AS n_values"
    )


def covariate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Align the pollutant and weather covariates with each city's PM2.5 series."""
    series = Dataset(_readings(spark, folder), covariates=COVARIATES).fresh_series()
    return series.selectExpr("city", "ts", "value AS pm25", *COVARIATES, "n_observed")


def series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five LSTM input features per row: log value and cyclical month and day-of-week encodings."""
    return features.series_features(
        load_pm25_dataset(spark, folder).fresh_series()
    ).select("city", "ts", *FEATURES)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each series chronologically into 70% training, 15% validation and 15% test rows."""
    return (
        load_pm25_dataset(spark, folder)
        .fresh_series()
        .select("city", "ts", "idx", "value", "split")
    )


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count and time range of each city's three splits."""
    return profiles.split_summary(load_pm25_dataset(spark, folder).fresh_series())


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each city's feature means and scales on the training split only."""
    return features.explode_scaler(
        features.fit_scaler(
            features.series_features(load_pm25_dataset(spark, folder).fresh_series())
        )
    )


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the features of all three splits using the training statistics."""
    return (
        load_pm25_dataset(spark, folder)
        .scaled()
        .select("city", "ts", "split", *FEATURES)
    )


def sliding_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build sliding-window LSTM samples, with a 24-step lookback and the next value as the target."""
    return sequences.sliding_sequences(load_pm25_dataset(spark, folder).chunks())


def batch_assignment(spark: SparkSession, folder: str, epochs: int = 2) -> DataFrame:
    """Assign samples to batches for the first ``epochs`` epochs: shuffled for training, otherwise chronological."""
    samples = sequences.select_target_rows(
        load_pm25_dataset(spark, folder).series
    ).select("city", "ts", "split", "sample_idx")
    batched = sequences.assign_batches(samples, epochs=epochs)
    return batched.select(
        "city", "ts", "epoch", "split", "sample_idx", "n_batches", "batch"
    )


def prepare_dataset(
    spark: SparkSession, folder: str, dest: str | None = None
) -> DataFrame:
    """Write each city's split series, scaler and samples, then summarize the stored series and samples."""
    tables = preparation.prepare_dataset(
        _readings(spark, folder), dest or new_scratch_path(spark, "dataset")
    )
    return profiles.sequence_summary(
        tables["series"].read(), tables["sequences"].read()
    )


def incremental_series_refresh(
    spark: SparkSession,
    folder: str,
    dest: str | None = None,
    cutoff: str = "2025-12-25",
) -> DataFrame:
    """Store the series as of ``cutoff``, merge in later arrivals, and count inserted, updated and deleted rows."""
    readings = _readings(spark, folder)
    store = SeriesStore(spark, dest or new_scratch_path(spark, "series"))
    is_before_cutoff = F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz")
    store.merge(readings.filter(is_before_cutoff), f"before {cutoff}")
    changes = store.merge(readings.filter(~is_before_cutoff), f"from {cutoff}")

    city_stats = (
        store.series.read()
        .groupBy("city")
        .agg(F.count("*").alias("n_after"), F.avg("value").alias("mean_value"))
    )
    count_cols = ["n_after", "n_inserted", "n_updated", "n_deleted"]
    report = city_stats.join(changes, "city", "full").fillna(0, count_cols)
    return report.selectExpr(
        "city",
        "n_after - n_inserted + n_deleted AS n_before",
        *count_cols,
        "mean_value",
    )
