"""Tests for the run registry: validity intervals, tensor deduplication, and loading by run ID or timestamp."""

import shutil
from dataclasses import replace
from datetime import timedelta, timezone

import pytest

from hazecast.plans.checkpoints import CheckpointStore, Runs
from hazecast.queries.checkpoints_sql import CHECKPOINT_REGISTRY
from hazecast.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, snapshot_files
from tests.made_up import HOUR, NAN, START, run, scaler, tensors, write_tables

RUN_CITY_AND_HOUR = {
    1: ("A", 0),
    2: ("A", 10),
    3: ("A", 10),
    4: ("A", 20),
    5: ("B", 5),
    6: ("C", 5),
    7: ("D", 0),
    8: ("D", 1),
}
EDGE_CASE_TENSORS = [
    *[(7, "same", [3], [NAN, None, -0.0]), (8, "renamed", [3], [NAN, None, 0.0])],
    *[
        (7, "nulls", [2], [None, 1.0]),
        (8, "nulls", [2], [1.0, None]),
        (8, "nan", [2], [NAN, 1.0]),
    ],
    *[
        (7, "shape", [1, 2], [1.0, 2.0]),
        (8, "shape", [2, 1], [1.0, 2.0]),
        (8, "twin", [2, 1], [1.0, 2.0]),
    ],
    (99, "of no run", [1, 2], [1.0, 2.0]),
]
TABLES = {
    "saved_runs": [
        (run_id, city, START + hours * HOUR, *run(run_id, city)[3:])
        for run_id, (city, hours) in RUN_CITY_AND_HOUR.items()
    ],
    "saved_weights": [
        (run_id, *tensor[1:])
        for run_id in range(1, 7)
        for tensor in tensors(min(run_id, 4), 2, 2)
    ]
    + EDGE_CASE_TENSORS,
    "saved_scalers": sum(map(scaler, range(2, 9)), []),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("runs"), TABLES)


@pytest.fixture(scope="module")
def saved(spark, folder):
    runs_df, weights_df, scalers_df = (
        read_table(spark, folder, name) for name in TABLES
    )
    return Runs(runs_df, weights_df).with_scalers(scalers_df)


@pytest.fixture(scope="module")
def home(spark, saved, tmp_path_factory):
    registry_dir = tmp_path_factory.mktemp("registry")
    for predicate in ("run_id IN (4, 2, 8)", "run_id != 2"):
        CheckpointStore(spark, str(registry_dir)).model_save(
            replace(saved, runs=saved.runs.filter(predicate))
        )
    return registry_dir


@pytest.mark.parametrize(
    ("request_", "run_ids"),
    [
        ({"run_id": 2}, [2]),
        ({"run_id": 5}, []),
        ({"at": START}, []),
        ({"at": START + 10 * HOUR}, [1]),
        ({"at": START.replace(tzinfo=timezone(timedelta(hours=-11)))}, [3]),
        ({"at": START + 999 * HOUR}, [4]),
    ],
)
def test_loads_current_and_superseded_runs_by_id_or_timestamp(
    spark, saved, home, request_, run_ids
):
    loaded = CheckpointStore(spark, str(home)).registered(["A", "a"], **request_)
    assert [row.run_id for row in loaded.runs.collect()] == run_ids
    assert_same_rows(
        loaded.tensors.drop("city"),
        saved.tensors.filter(saved.tensors.run_id.isin(run_ids)),
        tolerance=0,
    )


def test_loading_city_reads_only_its_run_and_tensor_partitions(spark, home, tmp_path):
    registry_copy = shutil.copytree(home, tmp_path / "copy")
    (pack_id,) = {
        row.pack
        for row in spark.read.parquet(f"{registry_copy}/runs/city=B")
        .selectExpr("inline(tensors)")
        .collect()
    }
    # Corrupt all other partitions, and add an invalid partition directory so that any full table listing fails.
    for file in registry_copy.rglob("*.parquet"):
        if file.parent.name not in ("city=B", f"pack={pack_id}"):
            file.write_bytes(b"damaged")
    for table in ("runs", "tensors"):
        (registry_copy / table / "stray=1").mkdir()
        (registry_copy / table / "stray=1/part.parquet").write_bytes(b"damaged")
    store = CheckpointStore(spark, str(registry_copy))
    assert (
        len(store.load(["B"]).tensors.collect()) == 10
        and store.model_lookup(["B"]).collect() == []
    )


def test_active_run_lookup_does_not_access_tensor_table(spark, home, monkeypatch):
    store = CheckpointStore(spark, str(home))
    monkeypatch.setattr(store, "tensors", None)
    assert_same_rows(
        store.in_service().select("city", "run_id"),
        [("A", 4), ("B", 5), ("C", 6), ("D", 8)],
    )
