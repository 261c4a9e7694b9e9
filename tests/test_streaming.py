"""Streaming jobs produce the same tables regardless of input order, batch boundaries or replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from hazecast.folders import Folder
from hazecast.plans.ingest import ReadingsStore
from hazecast.queries import streams_sql
from hazecast.session import new_scratch_path
from hazecast.sources.store import Table
from hazecast.sources.tables import read_table
from hazecast.streaming import errors, files, readings, training
from hazecast.streaming.runner import read_stream
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, snapshot_files
from tests.made_up import HOUR, START, frame, make_reading, make_regular_readings, run

JOBS = {
    "means": (
        "readings",
        readings.city_means_table,
        readings.keep_city_means,
        streams_sql.STREAM_CITY_MEANS,
    ),
    "gate": (
        "readings",
        readings.history_gate_table,
        readings.keep_history_gate,
        streams_sql.STREAM_HISTORY_GATE,
    ),
    "baselines": (
        "readings",
        readings.next_baselines_table,
        readings.keep_next_baselines,
        streams_sql.STREAM_NEXT_BASELINES,
    ),
    "errors": (
        "saved_forecasts",
        errors.running_errors_table,
        errors.keep_running_errors,
        streams_sql.STREAM_ERROR_METRICS,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_batches_recover_from_failure_between_write_and_commit(
    spark, odd_folder, tmp_path, monkeypatch, job
):
    source, make_table, start_stream, sql = JOBS[job]
    input_path = str(tmp_path / "inbox")
    table = make_table(spark, str(tmp_path))
    read_table(spark, odd_folder, source).repartition(3, F.rand(seed=1)).write.parquet(
        input_path
    )
    original_update, calls = Table.update, []
    scratch = Folder(spark, new_scratch_path(spark, "probe").rpartition("/")[0])
    scratch_before = scratch.names()

    def fail_after_second_batch(*args, **kwargs):
        original_update(*args, **kwargs)
        calls.append(None)
        if len(calls) == 2:
            raise OSError("stopped on purpose")

    monkeypatch.setattr(Table, "update", fail_after_second_batch)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        start_stream(
            read_stream(spark, input_path, source, files_per_batch=1), table
        ).awaitTermination()
    start_stream(
        read_stream(spark, input_path, source, files_per_batch=1), table
    ).awaitTermination()
    assert len(calls) == 4
    assert scratch.names() == scratch_before
    assert_matches_sql(table.read().drop(*readings.STATE_COLUMNS), odd_folder, sql)


@pytest.mark.parametrize("before_the_manifest", [True, False])
def test_files_are_loaded_exactly_once_across_restart(
    spark, odd_folder, tmp_path, monkeypatch, before_the_manifest
):
    input_path = str(tmp_path / "inbox")
    dest = str(tmp_path / "dest")
    original_upsert = Table.upsert
    manifest_upserts = []
    read_table(spark, odd_folder, "archive_objects").repartition(
        2, F.rand(seed=1)
    ).write.parquet(input_path)

    def fail_in_second_batch(table, *args):
        manifest_upserts.extend([table] * table.folder.path.endswith("/files"))
        should_fail = len(manifest_upserts) == 2 and table is manifest_upserts[-1]
        if not (should_fail and before_the_manifest):
            original_upsert(table, *args)
        if should_fail:
            raise OSError("stopped on purpose")

    def run_stream():
        objects = read_stream(spark, input_path, "archive_objects", files_per_batch=1)
        files.keep_readings_store(
            objects, read_table(spark, odd_folder, "city_sensors"), dest
        ).awaitTermination()

    monkeypatch.setattr(Table, "upsert", fail_in_second_batch)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_stream()
    run_stream()
    expected_files = {
        path: content
        for path, (_, content) in brute_force.expected_downloads(odd_folder).items()
    }
    assert_same_rows(
        ReadingsStore(spark, dest).readings.read().drop("file_path"),
        brute_force.consolidate(expected_files),
    )


def test_late_reading_rewrites_only_one_small_partition(spark, tmp_path):
    input_path = str(tmp_path / "inbox")
    table = readings.city_means_table(spark, str(tmp_path))

    def process_batch(rows):
        frame(spark, "readings", rows).write.parquet(input_path, "append")
        readings.keep_city_means(
            read_stream(spark, input_path, "readings"), table
        ).awaitTermination()
        return {
            path
            for path in snapshot_files(tmp_path / "city_means")
            if path.endswith(".parquet")
        }

    files_before = process_batch(
        [row for city in "ABCD" for row in make_regular_readings(city, [1.0] * 120)]
    )
    (rewritten_file,) = (
        process_batch(
            [make_reading("A", START + 30 * HOUR, 3.0, arrived=START + 999 * HOUR)]
        )
        - files_before
    )
    assert spark.read.parquet(f"{table.folder.path}/{rewritten_file}").count() == 24
    assert_same_rows(
        table.read().filter("value != 1").select("city", "ts", "value"),
        [("A", START + 30 * HOUR, 2.0)],
    )
    assert table.read().count() == 480


def test_late_epochs_trigger_and_revert_early_stopping_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    input_path = str(tmp_path / "inbox")
    table = training.training_progress_table(spark, str(tmp_path))
    runs = frame(spark, "saved_runs", [run(1, "A")])
    original_upsert = Table.upsert

    def process_batch(losses):
        frame(
            spark, "saved_epochs", [(1, *loss, loss[1], 2.0) for loss in losses]
        ).write.parquet(input_path, "append")
        training.keep_training_progress(
            read_stream(spark, input_path, "saved_epochs"), table, runs
        ).awaitTermination()
        return (
            table.read()
            .select("n_epochs", "epoch", "best_epoch", "patience_used", "status")
            .collect()
        )

    def fail_between_writes(target, *args):
        if target is table:
            raise OSError("stopped on purpose")
        original_upsert(target, *args)

    assert process_batch(
        [(epoch, 5.0) for epoch in range(1, 18) if epoch not in (3, 9)]
    ) == [(15, 17, 1, 14, "running")]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Table, "upsert", fail_between_writes)
        process_batch([(3, 6.0)])
    assert process_batch([(18, 1.0)]) == [(16, 17, 1, 15, "stopped_early")]
    assert process_batch([(9, 4.0)]) == [(18, 18, 18, 0, "running")]
