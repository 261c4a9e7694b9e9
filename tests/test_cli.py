"""End-to-end CLI tests, from archive files to forecasts."""

import pytest

from hazecast.cli import parse_arguments
from tests.compare import snapshot_files
from tests.made_up import (
    HOUR,
    START,
    make_archive_key,
    make_regular_readings,
    make_sensor_file,
    generate_daily_cycle,
    write_tables,
)

ARCHIVE_ARGS = "--archive @/archive --catalog @/sensors.csv"
READINGS_ARGS = "--readings @/data/readings"
CHECKPOINT_ARGS = "--checkpoints @/out/checkpoints"
SMALL_MODEL_ARGS = "--hidden-size 2 --max-epochs 1 --city-batch-size B 64"


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("home")
    for sensor_id in (1, 2):
        path = base_dir / "archive" / make_archive_key(sensor_id, 2024, "march.csv.gz")
        path.parent.mkdir(parents=True)
        path.write_bytes(make_sensor_file(generate_daily_cycle(300, sensor_id)))
    (base_dir / "sensors.csv").write_text("city,sensor_id\nA,1\nB,2\n")
    return base_dir


@pytest.fixture(scope="module")
def hazecast(spark, home):
    def run_command(command):
        args = parse_arguments(command.replace("@", str(home)).split())
        return args.job(spark, args).collect()

    return run_command


@pytest.fixture(scope="module")
def consolidated(hazecast):
    assert dict(hazecast(f"download {ARCHIVE_ARGS} --dest @/data")) == {
        "ok": 2,
        "no_files": 18,
    }
    assert dict(hazecast("consolidate --root @/data/landing --dest @/data")) == {
        "ok": 2
    }


@pytest.fixture(scope="module")
def checkpointed(hazecast, consolidated):
    assert (
        len(hazecast(f"run --root @/data/landing --dest @/out {SMALL_MODEL_ARGS}")) == 2
    )


def test_rerun_overwrites_only_selected_cities(hazecast, checkpointed, home):
    files_before = snapshot_files(home / "out")
    assert (
        len(
            hazecast(
                f"run --root @/data/landing --dest @/out {SMALL_MODEL_ARGS} --cities A --seed 1"
            )
        )
        == 2
    )
    changed_paths = files_before.keys() ^ snapshot_files(home / "out").keys()
    assert any("checkpoints/runs/city=A" in path for path in changed_paths)
    assert not any("city=B" in path for path in changed_paths)


def test_lookup_evaluate_forecast_and_export_from_checkpoints(hazecast, checkpointed):
    stored_metrics = hazecast(f"lookup {CHECKPOINT_ARGS} --name MAE")
    assert len(stored_metrics) == 10
    mae_by_city = {
        row.city: row.mae
        for row in hazecast(
            f"evaluate {CHECKPOINT_ARGS} {READINGS_ARGS} --dest @/evaluated"
        )
    }
    assert mae_by_city == pytest.approx(
        {row.city: row.value for row in stored_metrics if row.model == "LSTM"}
    )
    forecasts = hazecast(f"forecast {CHECKPOINT_ARGS} {READINGS_ARGS} --dest @/next")
    assert sorted((row.city, row.ts) for row in forecasts) == [
        ("A", START + 300 * HOUR),
        ("B", START + 300 * HOUR),
    ]
    assert (
        len(
            hazecast(
                f"export {CHECKPOINT_ARGS} --dest @/exported --format json --cities B"
            )
        )
        == 5
    )


def test_downstream_commands_use_train_output(hazecast, consolidated):
    assert (
        len(
            hazecast(
                f"train {READINGS_ARGS} {SMALL_MODEL_ARGS} --cities A --dest @/trained"
            )
        )
        == 1
    )
    store_args = "--checkpoints @/trained/checkpoints --cities A"
    assert hazecast(f"monitor {store_args} {READINGS_ARGS} --dest @/monitored") == []
    (progress,) = hazecast("follow --training @/trained --dest @/followed")
    assert (progress.city, progress.epoch, progress.status) == (
        "A",
        1,
        "finished",
    ) and progress.samples_per_second > 0
    assert [
        (row.version, row.usable)
        for row in hazecast(f"runs {store_args} --at 2999-01-01")
    ] == [(1, True)]
    assert (
        len(hazecast(f"explain {store_args} {READINGS_ARGS} --dest @/explained")) == 29
    )
    assert [
        row.city
        for row in hazecast(f"promote {store_args} {READINGS_ARGS} --dest @/promoted")
    ] == ["A"]
    (forecast,) = hazecast(
        f"refresh-forecasts {store_args} {ARCHIVE_ARGS} --number 7 --dest @/recurring"
    )
    assert (forecast.city, forecast.ts, forecast.last_pass) == (
        "A",
        START + 300 * HOUR,
        7,
    )


def test_forecast_skips_checkpoints_with_mismatched_dataset_settings(
    hazecast, checkpointed
):
    assert (
        hazecast(
            f"forecast {CHECKPOINT_ARGS} {READINGS_ARGS} --dest @/other --sequence-length 12"
        )
        == []
    )


@pytest.mark.parametrize(
    ("line", "n_rows"),
    [
        (f"load {ARCHIVE_ARGS}", 1),
        (f"baselines {ARCHIVE_ARGS} --first-year 2024", 4),
        (f"prepare {READINGS_ARGS} --packed", 3),
        (f"refresh-series {READINGS_ARGS} --delivery first", 1),
        (f"compare {READINGS_ARGS} {SMALL_MODEL_ARGS} --no-restore-best", 5),
    ],
)
def test_single_city_jobs_return_expected_row_counts(
    hazecast, consolidated, tmp_path, line, n_rows
):
    assert len(hazecast(f"{line} --cities A --dest {tmp_path}")) == n_rows


@pytest.mark.parametrize(
    "line",
    ["consolidate --root @/typo", "download --archive @/typo --catalog @/sensors.csv"],
)
def test_missing_source_path_raises(hazecast, tmp_path, line):
    with pytest.raises(FileNotFoundError, match="typo"):
        hazecast(f"{line} --dest {tmp_path}")


def test_watch_processes_inbox(hazecast, tmp_path):
    inbox = write_tables(
        tmp_path / "inbox",
        {
            "readings": make_regular_readings("A", [1.0, 2.0])
            + make_regular_readings("B", [3.0])
        },
    )
    (row,) = hazecast(
        f"watch next-baselines --inbox {inbox} --dest {tmp_path} --cities A"
    )
    assert tuple(row) == ("A", START + HOUR, 2, 2.0, None, None)


def test_query_runs_named_query_and_writes_output(
    spark, hazecast, odd_folder, tmp_path
):
    rows = hazecast(
        f"query catalog_entries --tables {odd_folder} --output {tmp_path}/result"
    )
    assert len(rows) == spark.read.parquet(f"{tmp_path}/result").count() == 7


def test_training_query_trains_only_selected_cities(hazecast, odd_folder):
    (row,) = hazecast(
        f"query shared_lstm_train --tables {odd_folder} {SMALL_MODEL_ARGS} --cities Gappy"
    )
    assert row.pooled_n_train == row.n_train
