"""Tests for baseline forecasts, error metrics and report tables, using examples small enough to verify by hand."""

import math

import numpy as np
import pytest

from hazecast.operators import baselines, losses, metrics, residuals
from hazecast.operators.features import chronological_split
from hazecast.queries import reports as queries
from hazecast.settings import DatasetSettings
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.made_up import HOUR, NAN, START, forecasts, frame

RUN_KEYS = ["run_id"]


def split_series(spark, values, train_ratio, val_ratio):
    rows = [
        ("A", START + idx * HOUR, idx, float(value), False, len(values))
        for idx, value in enumerate(values)
    ]
    series_df = frame(
        spark,
        "city string, ts timestamp_ntz, idx bigint, value double, imputed boolean, n_rows bigint",
        rows,
    )
    return chronological_split(
        series_df, DatasetSettings(train_ratio=train_ratio, val_ratio=val_ratio)
    )


def collect_predictions(forecast_df):
    return [row.prediction for row in forecast_df.orderBy("ts").collect()]


def make_forecasts_with_residuals(spark, values):
    return frame(
        spark,
        "saved_forecasts",
        forecasts(1, "LSTM", map(float, values), [0.0] * len(values)),
    )


def test_baselines_match_hand_computed_values(spark):
    series_df = split_series(spark, [1, 2, 3, 4, 100, 100, 10, 20, 30], 0.45, 0.25)
    assert collect_predictions(baselines.persistence_forecast(series_df)) == [10, 20]
    assert collect_predictions(
        baselines.moving_average_forecast(series_df, windows=[3, 30])
    ) == pytest.approx([17 / 3, 34 / 3, 20])
    assert collect_predictions(
        baselines.moving_average_forecast(series_df, windows=[3], causal=True)
    ) == pytest.approx([68, 70, 130 / 3])
    assert_same_rows(
        metrics.error_metrics(baselines.baseline_forecasts(series_df)).drop("city"),
        [
            ("PERSISTENCE", 2, 10.0, 10.0, -3.0),
            ("MA7", 1, 20.0, 20.0, None),
            ("SMM", 3, 17.5, 19.3110503771, -4.59375),
        ],
    )


def test_windows_span_block_boundaries(spark):
    values = np.random.default_rng(1).uniform(0, 50, 12_000)
    series_df = split_series(spark, values, 0.125, 0.125)
    train_and_test = np.concatenate([values[:1500], values[3000:]])
    expected = np.convolve(train_and_test, np.full(30, 1 / 30), "valid")[-9000:]
    assert collect_predictions(
        baselines.moving_average_forecast(series_df, windows=[30])
    ) == pytest.approx(expected)
    assert (
        collect_predictions(baselines.persistence_forecast(series_df))
        == values[3000:-1].tolist()
    )


def test_r2_for_constant_actuals_and_single_row(spark):
    rows = forecasts(1, "exact", [2.0, 2.0], [2.0, 2.0]) + forecasts(
        1, "off", [2.0, 2.0], [2.0, 3.0]
    )
    metrics_df = metrics.error_metrics(
        frame(
            spark, "saved_forecasts", rows + forecasts(1, "one", [1.0, NAN], [2.0, 2.0])
        ),
        RUN_KEYS,
    )
    assert_same_rows(
        metrics_df.select("model", "r2"), [("exact", 1.0), ("off", 0.0), ("one", None)]
    )


def test_comparison_table_formatting_and_best_model_tie_breaking(spark):
    rows = [
        ("A", "SMM", 1234.5, 0.5, -1e-6),
        ("A", "PERSISTENCE", 1234.49, 0.5 + 1e-10, None),
        ("A", "Own", 0.004, 0.5, 1.0),
    ]
    metrics_df = frame(
        spark, "city string, model string, mae double, rmse double, r2 double", rows
    )
    expected = [
        ("SMM", 5, "1234.50", "0.50", "-0.0000", "-0.00%"),
        ("PERSISTENCE", 2, "1234.49", "0.50", "N/A", "-"),
        ("Own", None, "0.00", "0.50", "1.0000", "100.00%"),
    ]
    assert_same_rows(metrics.comparison_table(metrics_df).drop("city"), expected)
    assert_same_rows(
        metrics.select_best_model(metrics_df).select("metric", "model"),
        [("MAE", "Own"), ("RMSE", "PERSISTENCE")],
    )


def test_residual_summaries_match_hand_computed_values(spark):
    forecasts_df = make_forecasts_with_residuals(spark, [-2, -1, 0, 1, 2, 28])
    stddev = math.sqrt(794 / 6 - (28 / 6) ** 2)
    assert_same_rows(
        residuals.residual_stats(forecasts_df, RUN_KEYS),
        [(1, "LSTM", 6, 28 / 6, stddev, -2.0, 28.0, 1.5)],
    )
    assert_same_rows(
        residuals.residual_boxplot(forecasts_df, RUN_KEYS),
        [(1, "LSTM", 6, 28 / 6, -0.75, 0.5, 1.75, -2.0, 2.0, 1, [28.0])],
    )
    counts = [
        row.n
        for row in residuals.residual_histogram(forecasts_df, RUN_KEYS)
        .orderBy("bin")
        .collect()
    ]
    assert counts == [1] * 5 + [0] * 24 + [1]


def test_equal_residuals_fall_in_the_middle_bin(spark):
    bins = (
        residuals.residual_histogram(
            make_forecasts_with_residuals(spark, [3, 3]), RUN_KEYS
        )
        .orderBy("bin")
        .collect()
    )
    assert (bins[0].bin_lo, bins[-1].bin_hi, bins[15].n) == (2.5, 3.5, 2)


def test_boxplot_whisker_is_clamped_to_quartile(spark):
    box = residuals.residual_boxplot(
        make_forecasts_with_residuals(spark, [0, 0, 0, 100]),
        RUN_KEYS,
        list_outliers=False,
    ).first()
    assert (box.q3, box.whisker_hi, box.n_outliers) == (25, 25, 1)


def test_early_stopping_matches_hand_computed_values(spark, either_plan):
    val_losses = [50.0, 40.0, 40.0, 30.0, 35.0, 30.0, 32.0, 10.0]
    epochs_df = frame(
        spark,
        "city string, epoch int, val_loss double",
        [("A", *pair) for pair in enumerate(val_losses, 1)],
    )
    assert_same_rows(
        losses.early_stopping(epochs_df, patience=3), [("A", 4, 30.0, 7, True, 1)]
    )


def test_epoch_loss_weights_partial_and_full_batches_equally(spark):
    rows = [("A", idx, 2, 0.0, error) for idx, error in enumerate([1.0, -1.0, 2.0])]
    scored_df = frame(
        spark,
        "city string, sample_idx bigint, batch_size int, y double, y_hat double",
        rows,
    )
    assert_same_rows(losses.epoch_loss(scored_df), [("A", 2, 3, 2, 2.5, 2.0)])


def test_approximate_quantiles_are_within_rank_error_bounds(
    spark, odd_folder, medium_folder
):
    for folder in (odd_folder, medium_folder):
        residuals_sql = (
            "SELECT model, list_sort(list(actual - prediction)) FROM saved_forecasts"
        )
        sorted_residuals = dict(
            fetch_sql_rows(
                folder,
                f"{residuals_sql} WHERE isfinite(actual) AND isfinite(prediction) GROUP BY model",
            )
        )
        rows = queries.approx_residual_quantiles(spark, folder).collect()
        assert len(rows) == 7 * len(sorted_residuals)
        for model, percentile, n, residual in rows:
            rank_bounds = [
                np.floor((percentile / 100 - 0.002) * n),
                np.ceil((percentile / 100 + 0.002) * n),
            ]
            low, high = np.clip(rank_bounds, 1, n).astype(int) - 1
            assert n == len(sorted_residuals[model])
            assert (
                sorted_residuals[model][low]
                <= residual
                <= sorted_residuals[model][high]
            )
