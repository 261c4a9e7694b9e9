"""Compare each query with its reference SQL, where one exists, on edge-case tables."""

import inspect

import pytest

from hazecast.queries import (
    archive,
    archive_sql,
    baselines,
    baselines_sql,
    checkpoints,
    checkpoints_sql,
    networks,
    networks_sql,
    reports,
    reports_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

MODULES = {
    archive: archive_sql,
    series: series_sql,
    baselines: baselines_sql,
    networks: networks_sql,
    checkpoints: checkpoints_sql,
    reports: reports_sql,
    streams: streams_sql,
}
CASES = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in MODULES.items()
    for name, query in inspect.getmembers(query_module, inspect.isfunction)
    if query.__module__ == query_module.__name__
    and hasattr(sql_module, name.upper())
    and not name.startswith("_")
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_edge_case_tables(spark, odd_folder, name):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, odd_folder), odd_folder, sql)


@pytest.mark.parametrize(
    "name",
    [
        "archive_selection",
        "catalog_entries",
        "checkpoint_registry",
        "compare_baselines",
        "detect_frequency",
        "early_stopping",
        "model_leaderboard",
        "residual_boxplot",
        "residual_series",
        "residual_stats",
        "scaled_features",
        "training_history",
    ],
)
def test_large_key_plan_matches_sql_on_sample_tables(
    spark, sample_folder, every_key_is_large, name
):
    query, sql = CASES[name]
    assert_matches_sql(query(spark, sample_folder), sample_folder, sql)
