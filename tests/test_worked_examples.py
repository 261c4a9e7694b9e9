"""Query tests on small tables with hand-computed expected results."""

from datetime import datetime

import pytest

from hazecast.queries import archive, baselines, reports, series
from tests.compare import assert_same_rows
from tests.made_up import (
    HOUR,
    NAN,
    START,
    make_archive_rows,
    forecasts,
    make_archive_key,
    make_reading,
    make_regular_readings,
    run,
    write_tables,
)

DAY = 24 * HOUR


def make_ramp(n):
    """Return 0, 1, ..., n - 1 as floats. The mean of k consecutive values is (k - 1) / 2 below the last one."""
    return [float(i) for i in range(n)]


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_expected_and_missing_partitions(ask):
    city_sensors = [("A", 1), ("A", 1), ("B", 2)]
    matched_objects = {
        make_archive_key(1, year, "x/a"): b"" for year in range(2017, 2026)
    }
    unmatched_objects = {
        make_archive_key(1, 2016, "x/"): b"",
        make_archive_key("02", 2016, "a"): b"",
        make_archive_key(2, 2015, "a"): b"",
    }
    expected = [
        (city, sensor, year, make_archive_key(sensor, year, ""))
        for city, sensor in city_sensors[1:]
        for year in range(2016, 2026)
    ]
    assert_same_rows(
        ask(archive.expected_partitions, city_sensors=city_sensors), expected
    )
    assert_same_rows(
        ask(
            archive.missing_partitions,
            archive_objects=make_archive_rows(matched_objects | unmatched_objects),
        ),
        [(*expected[0], True), *[(*row, False) for row in expected[10:]]],
    )


def test_resuming_a_download(ask):
    objects = {
        make_archive_key(1, 2024, name): content
        for name, content in {"new": b"1", "same": b"22", "m/cut": b"333"}.items()
    }
    landed_files = {
        "A/Sensor_1/2024/same": b"22",
        "A/Sensor_1/2024/cut": b"3",
        "notes": b"4444",
    }
    result = ask(
        archive.archive_download_resume,
        city_sensors=[("A", 1)],
        archive_objects=make_archive_rows(objects),
        landed_files=[(path, START, content) for path, content in landed_files.items()],
    )
    assert_same_rows(
        result.drop("sha256"),
        [
            ("A/Sensor_1/2024/new", "added", make_archive_key(1, 2024, "new"), 1),
            ("A/Sensor_1/2024/same", "unchanged", make_archive_key(1, 2024, "same"), 2),
            ("A/Sensor_1/2024/cut", "replaced", make_archive_key(1, 2024, "m/cut"), 3),
            ("notes", "kept", None, 4),
        ],
    )


def test_sensor_quality(ask):
    rows = [
        make_reading("A", "junk", 1.0, "PM25"),
        make_reading("A", "junk", None),
        make_reading("A", START, NAN),
    ]
    rows += [
        make_reading("A", START, -1.0, arrived=START + 72 * HOUR),
        make_reading("A", START, -0.9, arrived=START + 73 * HOUR),
    ]
    rows += [
        make_reading("A", "2024-03-01T01:00:00+01:00", 5.0),
        make_reading("A", START + HOUR, 5.0),
    ]
    assert_same_rows(
        ask(series.sensor_quality_report, readings=rows),
        [("A", 1, 7, 1, 1, 1, 1, 3, 3, 1)],
    )


def test_preview_returns_five_earliest_clean_readings(ask):
    rows = make_regular_readings("A", make_ramp(9))[::-1] + [
        make_reading("A", "junk", 99.0),
        make_reading("A", START - DAY, 99.0, "o3"),
    ]
    assert_same_rows(
        ask(series.readings_preview, readings=rows).select("value"),
        [(value,) for value in make_ramp(5)],
    )


def test_history_gate(ask):
    rows = (
        make_regular_readings("Ok", make_ramp(240))
        + make_regular_readings("Short", make_ramp(239)) * 2
        + make_regular_readings("Coded", [-999.0] * 240)
    )
    rows += make_regular_readings(
        "Dense", make_ramp(240), step=HOUR / 4
    ) + make_regular_readings("Ozone", make_ramp(1), parameter="o3")
    assert_same_rows(
        ask(series.history_gate, readings=rows, city_sensors=[("Listed", 1)]),
        [
            ("Ok", 240, True, "ok"),
            ("Short", 239, False, "too_short"),
            ("Coded", 240, True, "no_values"),
            ("Dense", 240, True, "no_sequences"),
            ("Ozone", 0, False, "no_readings"),
            ("Listed", 0, False, "no_readings"),
        ],
    )


def test_half_hour_readings_are_dropped_by_grid_but_included_in_hourly_buckets(ask):
    rows = make_regular_readings("A", make_ramp(480), step=HOUR / 2) + [
        make_reading("A", START + HOUR / 2, 2.0),
        make_reading("A", START, None),
    ]
    assert_same_rows(
        ask(series.off_grid_losses, readings=rows),
        [("A", "H", 480, 240, 481, 241, 241 / 481)],
    )
    later_buckets = [
        ("A", START + hour * HOUR, 2 * hour + 0.5, False, 2) for hour in range(1, 240)
    ]
    assert_same_rows(
        ask(series.hourly_bucket_series), [("A", START, 1.0, False, 3), *later_buckets]
    )


def test_gap_runs(ask):
    rows = make_regular_readings("A", [None, -1.0, *make_ramp(250)[2:], NAN])
    del rows[10:13]
    assert_same_rows(
        ask(series.gap_runs, readings=rows),
        [
            ("A", START, START + HOUR, 2, "leading", None, 2.0),
            ("A", START + 10 * HOUR, START + 12 * HOUR, 3, "inner", 9.0, 13.0),
            ("A", START + 250 * HOUR, START + 250 * HOUR, 1, "trailing", 249.0, None),
        ],
    )


def test_covariates(ask):
    rows = make_regular_readings("A", make_ramp(240)) + make_regular_readings(
        "A", [-5.0, -999.0, 3.0], START + HOUR, parameter="temperature"
    )
    rows += make_regular_readings(
        "A", [-5.0, 8.0, 6.0], step=HOUR / 2, parameter="pm10"
    )
    temperatures = [-5.0, -5.0, -1.0] + [3.0] * 237
    observed = [0, 2, 0, 1] + [0] * 236
    assert_same_rows(
        ask(series.covariate_series, readings=rows),
        [
            (
                "A",
                START + i * HOUR,
                i,
                6,
                None,
                None,
                temperatures[i],
                None,
                None,
                observed[i],
            )
            for i in range(240)
        ],
    )


def test_daily_baselines(ask):
    first_day = datetime(2023, 1, 1)
    rows = [
        row
        for hour in (0, 23)
        for row in make_regular_readings(
            "A",
            [value + hour for value in make_ramp(300)],
            first_day + hour * HOUR,
            DAY,
        )
    ]
    scores = ask(
        baselines.compare_baselines_daily,
        readings=[*rows, make_reading("A", first_day + 299 * DAY, -999.0)],
    )
    # Days 0-209 are the training set and 255-299 the test set. The variance of k consecutive days is (k * k - 1) / 12.
    variance = (45 * 45 - 1) / 12
    # The moving-average window skips the 45 validation days, so each of its j training days lags by an extra 45 days.
    ma7_mse, ma30_mse = (
        sum(((w - 1) / 2 + 45 * max(j, 0) / w) ** 2 for j in range(w - 45, w)) / 45
        for w in (7, 30)
    )
    assert_same_rows(
        scores,
        [
            ("A", "PERSISTENCE", 300, 44, 1.0, 1.0, 1 - 12 / (44 * 44 - 1)),
            ("A", "MA7", 300, 45, 6.0, ma7_mse**0.5, 1 - ma7_mse / variance),
            ("A", "MA30", 300, 45, 29.0, ma30_mse**0.5, 1 - ma30_mse / variance),
            (
                "A",
                "SMM",
                300,
                45,
                172.5,
                (172.5**2 + variance) ** 0.5,
                -(172.5**2) / variance,
            ),
        ],
    )


def test_backtest(ask):
    scores = ask(
        baselines.baseline_backtest, readings=make_regular_readings("A", make_ramp(500))
    )
    # Fold k has 100 * k rows. It tests on the last 15 * k (mean 92.5 * k - 0.5) and trains on the first 70 * k (mean 35 * k - 0.5).
    expected = [
        ("A", k, model, START + (100 * k - 1) * HOUR, n, mae)
        for k in range(1, 6)
        for model, n, mae in (
            ("PERSISTENCE", 15 * k - 1, 1.0),
            ("SMM", 15 * k, 57.5 * k),
            ("MA7", 15 * k, 6.0),
        )
    ]
    assert_same_rows(scores.filter("model != 'MA30'").drop("rmse"), expected)


def test_window_search(ask):
    rows = make_regular_readings("A", make_ramp(300)) + make_regular_readings(
        "B", [0, 4] * 150
    )
    result = ask(baselines.moving_average_window_search, readings=rows)
    alternating_mae_by_window = {
        1: 4.0,
        2: 2.0,
        3: 8 / 3,
        7: 16 / 7,
        12: 2.0,
        24: 2.0,
        30: 2.0,
    }
    assert_same_rows(
        result,
        [
            ("A", size, 45, 45, (size + 1) / 2, (size + 1) / 2, size == 1)
            for size in alternating_mae_by_window
        ]
        + [
            ("B", size, 45, 45, mae, mae, size == 2)
            for size, mae in alternating_mae_by_window.items()
        ],
    )


def test_leaderboard_and_run_summary(ask):
    residuals_by_run = {1: ([9, 9], [1, 1]), 2: ([0, 3], [2, 2]), 3: ([4, 4], [2, 2])}
    rows = [
        row
        for run_id, model_residuals in residuals_by_run.items()
        for model, residuals in zip(("LSTM", "PERSISTENCE"), model_residuals)
        for row in forecasts(
            run_id, model, [10, 20], [10 - residuals[0], 20 - residuals[1]]
        )
    ]
    runs = [run(1, "A", 2023), run(2, "A"), run(3, "B")]
    assert_same_rows(
        ask(reports.model_leaderboard, saved_runs=runs, saved_forecasts=rows),
        [("LSTM", 2, 1, 0, 1, (25 - 100) / 2), ("PERSISTENCE", 2, 1, 2, 0, None)],
    )
    summary = ask(reports.run_summary).filter("run_id = 2")
    columns = (
        "mae",
        "mae_gain_pct",
        "beats_persistence",
        "best_mae_model",
        "best_rmse_model",
    )
    assert_same_rows(
        summary.select(*columns), [(1.5, 25.0, True, "LSTM", "PERSISTENCE")]
    )


def test_overlays_by_position_and_by_time(ask):
    rows = forecasts(1, "SMM", make_ramp(1_102), [0.0] * 1_102)
    rows += forecasts(1, "LSTM", make_ramp(1_102)[1:], [NAN] + [1.0] * 1_100, 1)

    def make_overlay_rows(model, offset, n, prediction, bounds):
        return [
            (
                1,
                model,
                step,
                START + (offset + step) * HOUR,
                offset + step,
                prediction,
                *bounds,
            )
            for step in range(n)
        ]

    by_position = make_overlay_rows("SMM", 0, 1_000, 0, (0, 1_001)) + make_overlay_rows(
        "LSTM", 2, 1_000, 1, (0, 1_001)
    )
    assert_same_rows(ask(reports.prediction_overlay, saved_forecasts=rows), by_position)
    by_time = make_overlay_rows("SMM", 2, 1_100, 0, (2, 1_101)) + make_overlay_rows(
        "LSTM", 2, 1_100, 1, (2, 1_101)
    )
    assert_same_rows(ask(reports.prediction_overlay_by_time), by_time)


def test_outliers_and_overlay_residuals(ask):
    rows = forecasts(1, "SMM", [0.0, 1.0, 2.0, 3.0, 30.0, 2.5], [0.0] * 6) + forecasts(
        1, "LSTM", [1.0] * 5, [1.0] * 5
    )
    outliers = ask(reports.residual_outliers, saved_forecasts=rows)
    assert_same_rows(
        outliers.select("model", "ts", "residual"), [("SMM", START + 4 * HOUR, 30.0)]
    )
    boxplot_stats = ask(reports.overlay_residual_boxplot).select(
        "model", "q1", "q2", "q3", "outliers"
    )
    assert_same_rows(
        boxplot_stats, [("SMM", 1.0, 2.0, 3.0, [30.0]), ("LSTM", 0.0, 0.0, 0.0, [])]
    )
    bins = (
        ask(reports.overlay_residual_histogram)
        .filter("model = 'SMM' AND n > 0")
        .select("bin_lo", "n")
    )
    assert_same_rows(bins, [(bin_lo, 1) for bin_lo in (0.0, 1.0, 2.0, 3.0, 29.0)])
