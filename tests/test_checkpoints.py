"""Tests for checkpoint forecasting, monitoring and promotion against a NumPy reference implementation."""

import math
from dataclasses import dataclass, replace
from datetime import UTC, datetime

import numpy as np
import pytest
from hazecast.plans.checkpoints import CheckpointStore
from hazecast.queries import checkpoints as queries
from hazecast.sources.store import Table
from tests import brute_force
from tests.compare import assert_same_rows, snapshot_files
from tests.made_up import (
    HOUR,
    INF,
    NAN,
    START,
    make_archive_rows,
    make_archive_key,
    make_regular_readings,
    run,
    scaler,
    make_sensor_file,
    tensors,
    generate_daily_cycle,
    write_tables,
)


def features(values):
    """Return the unscaled feature matrix for an hourly series that begins at START."""
    cycle_fractions = [
        (ts.month / 12, ts.weekday() / 7)
        for ts in (START + i * HOUR for i in range(len(values)))
    ]
    cyclical_features = [
        [f(2 * math.pi * fraction) for fraction in pair for f in (math.sin, math.cos)]
        for pair in cycle_fractions
    ]
    return np.column_stack([np.log1p(values), cyclical_features])


@dataclass(frozen=True)
class ReferenceNetwork:
    tensors: dict
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def saved(cls, run_id, *scaler_args):
        weights = {
            name: np.float32(flat_values).astype(float).reshape(shape)
            for _, name, shape, flat_values in make_weight_rows(run_id)
        }
        return cls(
            weights, *np.array([row[2:] for row in scaler(run_id, *scaler_args)]).T
        )

    def rescaled(self, values):
        matrix = features(values)
        return replace(
            self,
            means=matrix.mean(axis=0),
            scales=np.where(matrix.std(axis=0) < 1e-12, 1, matrix.std(axis=0)),
        )

    def samples(self, values, target_indices):
        matrix = (features([*values, 0]) - self.means) / self.scales
        matrix[np.abs(matrix) < 1e-12] = 0
        return (
            np.array([matrix[i - 24 : i] for i in target_indices]),
            matrix[list(target_indices), 0],
        )

    def forecasts(self, values, target_indices):
        scaled_predictions = brute_force.lstm_forward(
            self.tensors, self.samples(values, target_indices)[0]
        )
        return np.maximum(
            np.expm1(scaled_predictions * self.scales[0] + self.means[0]), 0
        )

    def next(self, values):
        return self.forecasts(values, [len(values)])[0]

    def mae(self, values, target_indices):
        return np.abs(
            self.forecasts(values, target_indices)
            - np.maximum(values, 0)[list(target_indices)]
        ).mean()


def saved_at(run_id, city, hours):
    return (run_id, city, START + hours * HOUR, *run(run_id, city)[3:])


def make_weight_rows(*run_ids):
    return [tensor for run_id in run_ids for tensor in tensors(run_id, 2, 2)]


def test_forecast_requires_valid_latest_checkpoint_and_reports_skip_reasons(
    spark, tmp_path
):
    bad_scalers = [
        scaler(10)[1:],
        scaler(11, NAN),
        scaler(12, None),
        scaler(13, 3.0, 0.0),
        scaler(14, 3.0, INF),
    ]
    bad_scaler_cities = [str(run_id) for run_id in range(10, 15)]
    tables = {
        "readings": [
            row
            for city in ("A", "B", "No run", *bad_scaler_cities)
            for row in make_regular_readings(city, generate_daily_cycle(250))
        ],
        "saved_runs": [
            run(1, "A"),
            run(2, "A"),
            run(3, "B"),
            run(4, "B", 2025),
            run(5, "Silent"),
        ]
        + [run(int(city), city) for city in bad_scaler_cities],
        "saved_weights": make_weight_rows(1, 2, 3, 5, *range(10, 15)),
        "saved_scalers": [
            (2, "wind", NAN, 0.0),
            *sum([*map(scaler, range(1, 6)), *bad_scalers], []),
        ],
    }
    forecasts_df = queries.checkpoint_forecast(
        spark, write_tables(tmp_path, tables), f"{tmp_path}/dest"
    )
    assert_same_rows(
        forecasts_df,
        [
            (
                "A",
                START + 250 * HOUR,
                2,
                generate_daily_cycle(250)[-1],
                ReferenceNetwork.saved(2).next(generate_daily_cycle(250)),
            )
        ],
    )
    skip_reasons = {
        "B": "bad_tensors",
        "No run": "no_checkpoint",
        "Silent": "no_readings",
    }
    skip_reasons |= dict.fromkeys(bad_scaler_cities, "bad_scaler")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/dest/unforecast").select("city", "reason"),
        skip_reasons.items(),
    )


def test_monitor_evaluates_each_run_on_its_serving_window(spark, tmp_path):
    values = [*generate_daily_cycle(299), -0.5]
    saved_hour_by_run = {1: -5, 2: 100, 3: 100, 4: 150.5, 5: 200, 6: 299}
    tables = {
        "readings": make_regular_readings("A", values),
        "saved_runs": [
            saved_at(run_id, "A", hour) for run_id, hour in saved_hour_by_run.items()
        ],
        "saved_weights": make_weight_rows(1, 2, 3, 5, 6),
        "saved_scalers": sum(map(scaler, saved_hour_by_run), []),
    }
    expected = []
    for run_id, serving_window in {
        1: range(24, 101),
        3: range(101, 151),
        5: range(201, 300),
    }.items():
        errors = (
            ReferenceNetwork.saved(run_id).forecasts(values, serving_window)
            - np.maximum(values, 0)[serving_window]
        )
        persistence_mae = np.abs(np.diff(values, prepend=0)[serving_window]).mean()
        window_bounds = (
            START + serving_window[0] * HOUR,
            START + serving_window[-1] * HOUR,
        )
        error_metrics = (
            np.abs(errors).mean(),
            math.sqrt((errors**2).mean()),
            persistence_mae,
        )
        expected.append(
            (
                run_id,
                "A",
                len(serving_window),
                *window_bounds,
                *error_metrics,
                ((np.log1p(values)[serving_window] - 3) / 0.5).mean(),
            )
        )
    folder = write_tables(tmp_path, tables)
    for _ in range(2):
        assert_same_rows(
            queries.checkpoint_monitor(spark, folder, f"{tmp_path}/dest"), expected
        )
    assert (
        spark.read.parquet(f"{tmp_path}/dest/served_forecasts").count() == 77 + 50 + 99
    )


def test_input_ablation_matches_reference_network(spark, tmp_path, either_plan):
    values = generate_daily_cycle(300)
    target_indices = range(234, 255)
    # The last scaler's scale is large enough to make the forecasts overflow.
    tables = {
        "readings": make_regular_readings("A", values)
        + make_regular_readings("No run", values)
        + make_regular_readings("Overflows", values),
        "saved_runs": [run(1, "A"), run(2, "Silent"), run(3, "Overflows")],
        "saved_weights": [
            *make_weight_rows(1, 2),
            (3, "fc.bias", [1], [50.0]),
            *make_weight_rows(3)[1:],
        ],
        "saved_scalers": scaler(1) + scaler(2) + scaler(3, scale=1e6),
    }

    def compute_masked_mae(mask):
        x, _ = ReferenceNetwork.saved(1).samples(values, target_indices)
        x[mask] = 0
        forecasts = np.expm1(
            brute_force.lstm_forward(ReferenceNetwork.saved(1).tensors, x) * 0.5 + 3
        )
        return np.abs(forecasts - np.take(values, target_indices)).mean()

    mae_by_input = {
        ("feature", i + 1): compute_masked_mae(np.s_[:, :, i]) for i in range(5)
    }
    mae_by_input |= {
        ("lag", lag): compute_masked_mae(np.s_[:, -lag]) for lag in range(1, 25)
    }
    expected = [
        (
            "A",
            *input_key,
            1,
            21,
            compute_masked_mae([]),
            mae,
            mae - compute_masked_mae([]),
        )
        for input_key, mae in mae_by_input.items()
    ]
    expected += [
        ("Overflows", *input_key, 3, 21, None, None, None) for input_key in mae_by_input
    ]
    assert_same_rows(
        queries.lstm_input_importance(
            spark, write_tables(tmp_path, tables), f"{tmp_path}/dest"
        ),
        expected,
    )
    assert len(list(tmp_path.glob("dest/input_importance/city=*"))) == 2
    skipped_df = spark.read.parquet(f"{tmp_path}/dest/unexplained").select(
        "city", "reason"
    )
    assert_same_rows(
        skipped_df, [("No run", "no_checkpoint"), ("Silent", "no_readings")]
    )


def test_promotion_requires_better_candidate_and_is_idempotent(spark, tmp_path):
    # The first saved scaler fits its city's data poorly. The second matches the level its city has drifted to.
    cities = {
        "Stale": (1, generate_daily_cycle(300), (7.0, 0.5)),
        "Apt": (2, generate_daily_cycle(210) + [200.0] * 90, (math.log(201), 0.01)),
    }
    tables = {
        "readings": [
            row
            for city, (_, values, _) in cities.items()
            for row in make_regular_readings(city, values)
        ],
        "saved_runs": [run(1, "Stale"), run(2, "Apt")],
        "saved_weights": make_weight_rows(1, 2),
        "saved_scalers": [
            row
            for run_id, _, scaler_args in cities.values()
            for row in scaler(run_id, *scaler_args)
        ],
    }
    expected = []
    for city, (run_id, values, scaler_args) in cities.items():
        current = ReferenceNetwork.saved(run_id, *scaler_args)
        trainer = brute_force.ReferenceAdamTrainer(current.tensors, 0.0001)
        candidate = current.rescaled(values[:210])
        trainer.one_pass(*candidate.samples(values, range(24, 210)), 32)
        fine_tuned = replace(candidate, tensors=trainer.tensors)
        val_maes = [
            network.mae(values, range(234, 255)) for network in (current, fine_tuned)
        ]
        selected = (current, fine_tuned)[run_id == 1]
        selected_results = (
            selected.means[0],
            selected.mae(values, range(279, 300)),
            selected.next(values),
        )
        expected.append((city, run_id, 21, *val_maes, run_id == 1, *selected_results))

    folder = write_tables(tmp_path, tables)
    started_at = datetime.now(UTC).replace(tzinfo=None)
    assert_same_rows(
        queries.checkpoint_promotion(spark, folder, f"{tmp_path}/dest"), expected
    )
    runs_df = (
        CheckpointStore(spark, f"{tmp_path}/dest/checkpoints")
        .registered(["Stale"])
        .runs
    )
    replaced, promoted = runs_df.orderBy("version").collect()
    assert (
        replaced.run_id == 1
        and replaced.service_until == promoted.saved_at > started_at
    )
    files_before = snapshot_files(tmp_path / "dest")
    assert_same_rows(
        queries.checkpoint_promotion(spark, folder, f"{tmp_path}/dest"), expected
    )
    assert snapshot_files(tmp_path / "dest") == files_before


def test_incremental_refresh_adds_forecasts_and_actuals_and_skips_unchanged_cities(
    spark, tmp_path
):
    values = generate_daily_cycle(260)
    old_file = make_sensor_file(values[:250])
    new_file = make_sensor_file(values[250:], START + 250 * HOUR)
    cities = {"Grows": 1, "Same": 2, "Lost": 3}
    # The last object is deliberately truncated.
    objects = {
        make_archive_key(1, 2024, "a"): old_file,
        make_archive_key(1, 2024, "b"): new_file,
        make_archive_key(2, 2024, "a"): old_file,
        make_archive_key(3, 2024, "a"): old_file[:9],
    }
    tables = {
        "city_sensors": list(cities.items()),
        "landed_files": [
            (f"{city}/Sensor_{sensor}/2024/a", START, old_file)
            for city, sensor in cities.items()
        ],
        "archive_objects": make_archive_rows(objects),
        "saved_runs": [run(run_id, city) for city, run_id in cities.items()],
        "saved_weights": make_weight_rows(1, 2, 3),
        "saved_scalers": sum(map(scaler, (1, 2, 3)), []),
    }
    first_forecasts = {
        run_id: ReferenceNetwork.saved(run_id).next(values[:250])
        for run_id in (1, 2, 3)
    }
    first_ts = START + 250 * HOUR
    second_ts = START + 260 * HOUR
    last_value = values[249]
    expected = [
        (
            "Grows",
            first_ts,
            1,
            1,
            last_value,
            first_forecasts[1],
            first_forecasts[1],
            values[250],
            260,
            np.mean(values),
        ),
        (
            "Grows",
            second_ts,
            1,
            2,
            values[-1],
            ReferenceNetwork.saved(1).next(values),
            None,
            None,
            260,
            np.mean(values),
        ),
        (
            "Same",
            first_ts,
            2,
            2,
            last_value,
            first_forecasts[2],
            first_forecasts[2],
            None,
            250,
            np.mean(values[:250]),
        ),
        (
            "Lost",
            first_ts,
            3,
            1,
            last_value,
            first_forecasts[3],
            first_forecasts[3],
            None,
            0,
            None,
        ),
    ]
    folder = write_tables(tmp_path, tables)
    series_path = tmp_path / "dest/series"
    assert_same_rows(
        queries.archive_to_forecast_refresh(spark, folder, f"{tmp_path}/dest"), expected
    )
    first_pass_mtime = (tmp_path / "dest/_FIRST_PASS").stat().st_mtime
    unchanged_partitions = {
        file.parent.name
        for file in series_path.glob("city=*/*.parquet")
        if file.stat().st_mtime < first_pass_mtime
    }
    assert unchanged_partitions == {"city=Same"}

    files_before = snapshot_files(series_path)
    assert_same_rows(
        queries.archive_to_forecast_refresh(spark, folder, f"{tmp_path}/dest"), expected
    )
    assert snapshot_files(series_path) == files_before
