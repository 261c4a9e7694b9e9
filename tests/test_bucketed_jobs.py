"""Tests that jobs return the same rows with a directory-per-partition layout and a bucketed layout."""

import pytest

from hazecast.queries.index import all_queries
from hazecast.sources import store
from tests.compare import assert_same_rows, configured

# Maps each query to one of the tables it writes.
TABLE_BY_JOB = {
    "report_export": "residual_series",
    "archive_to_readings_table": "readings",
    "incremental_series_refresh": "series",
    "checkpoint_save": "forecasts",
    "prepare_dataset": "sequences",
    "checkpoint_forecast": "checkpoints/runs",
    "checkpoint_monitor": "served_forecasts",
    "archive_to_baseline_metrics": "readings",
    "checkpoint_registry": "tensors",
    "evaluate_saved_model": "forecasts",
}


@pytest.mark.parametrize("name", TABLE_BY_JOB)
def test_results_do_not_depend_on_storage_layout(
    spark, request, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(store, "DEFAULT_BUCKETS", 2)
    # The edge-case dataset (odd_folder) produces no served forecasts.
    folder = request.getfixturevalue(
        "medium_folder" if TABLE_BY_JOB[name] == "served_forecasts" else "odd_folder"
    )
    query = all_queries()[name]
    expected = query(spark, folder, str(tmp_path / "folders")).collect()
    with configured(spark, {store.MOST_FOLDERS: "0"}):
        assert_same_rows(query(spark, folder, str(tmp_path / "buckets")), expected)
    assert {
        path.name.split("=")[0]
        for path in (tmp_path / "buckets" / TABLE_BY_JOB[name]).glob("*=*")
    } == {"bucket_of_2"}
