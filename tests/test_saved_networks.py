"""Test saved-network queries against a reference LSTM implementation, using samples prepared by DuckDB."""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pytest

from hazecast import TrainingSettings
from hazecast.models.fine_tuning import fine_tune
from hazecast.models.saved import networks_to_tensors, get_current_networks
from hazecast.operators.dataset import Dataset
from hazecast.queries import baselines_sql, networks_sql, series_sql
from hazecast.queries import networks as queries
from tests import brute_force
from tests.brute_force import batch_losses
from tests.compare import assert_same_rows, get_shuffled_columns, fetch_sql_rows
from tests.made_up import (
    frame,
    make_regular_readings,
    run,
    tensors,
    generate_daily_cycle,
)


@dataclass
class City:
    name: str
    run_id: int
    batch_size: int
    tensors: dict
    scaler: dict
    rows: list
    last_value: float

    def samples(self, split):
        """Return the target timestamps, input windows and target values for a split."""
        split_rows = [row for row in self.rows if row[1] == split]
        feature_matrix = np.array([row[2:] for row in split_rows])
        x = np.array(
            [feature_matrix[i - 24 : i] for i in range(24, len(split_rows))]
        ).reshape(-1, 24, 5)
        return (
            [row[0] for row in split_rows[24:]],
            x,
            np.array([row[2] for row in split_rows[24:]]),
        )

    def scored(self, split):
        timestamps, x, y = self.samples(split)
        return list(zip(timestamps, y, brute_force.lstm_forward(self.tensors, x)))

    def level(self, z):
        mean, scale = self.scaler["log_value"]
        return max(0.0, math.exp(z * scale + mean) - 1)

    def forecasts(self):
        return {
            ts: (self.level(y), self.level(y_hat))
            for ts, y, y_hat in self.scored("test")
        }

    def ahead(self, steps):
        feature_rows = [list(row[2:]) for row in self.rows[-24:]]
        ts = self.rows[-1][0]
        interval = self.rows[1][0] - self.rows[0][0]
        for _ in range(steps):
            ts += interval
            z = brute_force.lstm_forward(self.tensors, np.array([feature_rows[-24:]]))[
                0
            ]
            row = [z]
            for name, cycle_fraction in (
                ("month", ts.month / 12),
                ("day_of_week", ts.weekday() / 7),
            ):
                for trig_fn in (math.sin, math.cos):
                    mean, scale = self.scaler[f"{name}_{trig_fn.__name__}"]
                    row.append((trig_fn(2 * math.pi * cycle_fraction) - mean) / scale)
            feature_rows.append(row)
            yield ts, self.level(z)


@pytest.fixture(scope="module")
def cities(odd_folder):
    def fetch_grouped_rows(sql):
        groups = defaultdict(list)
        for key, *values in fetch_sql_rows(odd_folder, sql):
            groups[key].append(values)
        return groups

    scaled_features = fetch_grouped_rows(series_sql.SCALED_FEATURES)
    scalers = fetch_grouped_rows(series_sql.SCALER_FIT)
    weights = fetch_grouped_rows("FROM saved_weights")
    series = fetch_grouped_rows(series_sql.REGULAR_SERIES)
    current_runs_sql = (
        f"SELECT run_id FROM ({networks_sql.MODEL_SUMMARY}) WHERE is_current"
    )
    return [
        City(
            name,
            run_id,
            batch_size or 32,
            {
                tensor_name: np.reshape(values, shape)
                for tensor_name, shape, values in weights[run_id]
            },
            {feature: (mean, scale) for feature, _, mean, scale in scalers[name]},
            sorted(scaled_features[name]),
            max(series[name])[2],
        )
        for name, run_id, batch_size in fetch_sql_rows(
            odd_folder,
            f"SELECT city, run_id, batch_size FROM saved_runs WHERE run_id IN ({current_runs_sql})",
        )
        if name in scaled_features
    ]


def compute_error_metrics(pairs):
    actual, prediction = np.array(list(pairs)).T
    rmse = math.sqrt(np.mean((actual - prediction) ** 2))
    r2 = float(rmse < 1e-9) if np.ptp(actual) < 1e-9 else 1 - rmse**2 / actual.var()
    return len(actual), np.abs(actual - prediction).mean(), rmse, r2


def test_scores_match_reference(spark, odd_folder, cities, either_plan):
    expected = [
        (city.name, ts, split, city.run_id, y, y_hat)
        for city in cities
        for split in ("train", "val", "test")
        for ts, y, y_hat in city.scored(split)
    ]
    assert len(expected) > 1000
    assert_same_rows(queries.lstm_score(spark, odd_folder), expected)


def test_weights_are_not_shuffled_with_chunks(spark, odd_folder, either_plan):
    shuffles = get_shuffled_columns(queries.lstm_score(spark, odd_folder))
    assert any("rows" in columns for columns in shuffles)
    assert not any({"rows", "weights"} <= columns for columns in shuffles)


def test_forecasts_and_error_metrics_match_reference(
    spark, odd_folder, cities, tmp_path
):
    expected = [
        (city.name, ts, city.run_id, *pair)
        for city in cities
        for ts, pair in city.forecasts().items()
    ]
    assert_same_rows(queries.lstm_test_forecasts(spark, odd_folder), expected)
    assert_same_rows(
        queries.evaluate_saved_model(spark, odd_folder, str(tmp_path)),
        [
            (city.name, city.run_id, *compute_error_metrics(city.forecasts().values()))
            for city in cities
            if city.forecasts()
        ],
    )
    stored_df = spark.read.parquet(f"{tmp_path}/forecasts")
    assert_same_rows(
        stored_df.select("city", "ts", "run_id", "actual", "prediction"), expected
    )


def test_validation_loss_matches_reference(spark, odd_folder, cities):
    expected = []
    for city in cities:
        _, x, y = city.samples("val")
        if losses := batch_losses(city.tensors, x, y, city.batch_size):
            full_batch_loss = batch_losses(city.tensors, x, y, len(y))[0]
            expected.append(
                (
                    city.name,
                    city.run_id,
                    city.batch_size,
                    len(y),
                    len(losses),
                    np.mean(losses),
                    full_batch_loss,
                )
            )
    assert_same_rows(queries.validation_loss(spark, odd_folder), expected)


def test_baseline_comparison_uses_common_timestamps(spark, odd_folder, cities):
    forecasts = defaultdict(dict)
    for city, model, ts, *pair in fetch_sql_rows(
        odd_folder, baselines_sql.BASELINE_FORECASTS
    ):
        forecasts[city, model][ts] = pair
    expected = []
    for city in cities:
        forecasts[city.name, "LSTM"] = city.forecasts()
        models = ("LSTM", "PERSISTENCE", "MA7", "MA30", "SMM")
        if common_timestamps := set.intersection(
            *[set(forecasts[city.name, model]) for model in models]
        ):
            model_metrics = [
                compute_error_metrics(
                    forecasts[city.name, model][ts] for ts in common_timestamps
                )
                for model in models
            ]
            persistence_mae = model_metrics[1][1]
            for order, (model, metrics) in enumerate(zip(models, model_metrics), 1):
                expected.append(
                    (
                        city.name,
                        model,
                        order,
                        *metrics,
                        (
                            100 * (persistence_mae - metrics[1]) / persistence_mae
                            if persistence_mae
                            else None
                        ),
                    )
                )
    assert_same_rows(queries.saved_model_vs_baselines(spark, odd_folder), expected)


def test_recursive_and_next_step_forecasts_match_reference(spark, odd_folder, cities):
    eligible_cities = [city for city in cities if len(city.rows) >= 24]
    assert len(eligible_cities) < len(cities)
    assert_same_rows(
        queries.recursive_forecast(spark, odd_folder),
        [
            (city.name, horizon, ts, city.run_id, prediction)
            for city in eligible_cities
            for horizon, (ts, prediction) in enumerate(city.ahead(24), 1)
        ],
    )
    assert_same_rows(
        queries.next_step_forecast(spark, odd_folder),
        [
            (city.name, ts, city.run_id, city.last_value, prediction)
            for city in eligible_cities
            for ts, prediction in city.ahead(1)
        ],
    )


def test_fine_tuning_is_independent_of_shard_size(spark):
    dataset = Dataset(
        frame(
            spark,
            "readings",
            make_regular_readings("Long", generate_daily_cycle(7300))
            + make_regular_readings("Short", generate_daily_cycle(300)),
        )
    )
    runs_df = frame(spark, "saved_runs", [run(1, "Long"), run(2, "Short")])
    networks_df = get_current_networks(
        runs_df, frame(spark, "saved_weights", tensors(1, 2, 2) + tensors(2, 2, 2))
    )
    assert_same_rows(
        fine_tune(dataset, networks_df, TrainingSettings(shard_size=1024)),
        fine_tune(dataset, networks_df),
    )


def test_tensors_round_trip_through_flattening(spark):
    weights_df = frame(spark, "saved_weights", tensors(1, 2, 12))
    networks_df = get_current_networks(
        frame(spark, "saved_runs", [run(1, "A", layers=12)]), weights_df
    )
    assert_same_rows(
        networks_to_tensors(networks_df.selectExpr("*", "5 AS n_inputs"), ["run_id"]),
        weights_df,
        tolerance=0,
    )
