"""Task count scales with the number of readings so that task size stays bounded."""

import pytest
from pyspark.sql import functions as F

from hazecast import session
from hazecast.operators import catalog, cleaning, filling, grid
from hazecast.operators.dataset import Dataset
from hazecast.plans.ingest import ingest_archive
from hazecast.queries.index import all_queries
from tests.compare import assert_same_rows, get_executed_plan
from tests.made_up import (
    HOUR,
    START,
    frame,
    make_reading,
    make_regular_readings,
    generate_daily_cycle,
    write_tables,
)

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_shuffle_partitions_scale_with_row_count_unless_set_by_user(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 10)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "8")
    for n in (300, 600):
        assert (
            Dataset(
                frame(
                    isolated_spark,
                    "readings",
                    make_regular_readings("A", generate_daily_cycle(n)),
                )
            )
            .fresh_series()
            .count()
            == n
        )
        assert isolated_spark.conf.get(INITIAL_PARTITIONS_CONF) == str(n // 10)
    isolated_spark.conf.set(INITIAL_PARTITIONS_CONF, "9")
    session.configure_task_sizing(isolated_spark, 10_000)
    assert isolated_spark.conf.get(INITIAL_PARTITIONS_CONF) == "9"


def test_gap_filling_partitions_scale_with_row_count_for_long_series(
    spark, monkeypatch
):
    monkeypatch.setattr(filling, "_ROWS_PER_TASK", 10)
    for n in (300, 600):
        series = filling.build_regular_series(
            Dataset(
                frame(
                    spark,
                    "readings",
                    make_regular_readings("A", generate_daily_cycle(n)),
                )
            ).lines,
            block_rows=5,
        )
        assert series.rdd.getNumPartitions() == max(n // 10, session.parallelism(spark))
        assert [
            row.value for row in series.orderBy("idx").collect()
        ] == generate_daily_cycle(n)


@pytest.mark.parametrize(
    "name", ["baseline_backtest", "baseline_metrics_observed_only", "batch_assignment"]
)
def test_queries_fill_a_long_series_in_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch, name
):
    rows = [
        *make_regular_readings("A", generate_daily_cycle(300)),
        make_reading("A", START + 69_999 * HOUR, 5.0),
    ]
    task_counts = []
    original_parallelism = filling.parallelism
    monkeypatch.setattr(filling, "_ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(
        filling,
        "parallelism",
        lambda *args: task_counts.append(original_parallelism(*args))
        or task_counts[-1],
    )
    assert (
        all_queries()[name](spark, write_tables(tmp_path, {"readings": rows})).count()
        > 0
    )
    assert task_counts == [max(35, original_parallelism(spark))]


def test_instants_are_partitioned_by_row_count_regardless_of_advisory_partition_size(
    spark, monkeypatch
):
    task_counts = []
    original_with_gaps = grid.with_gaps
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 10)

    def spy_with_gaps(instants, keys):
        task_counts.append(instants.rdd.getNumPartitions())
        return original_with_gaps(instants, keys)

    monkeypatch.setattr(grid, "with_gaps", spy_with_gaps)
    for n in (300, 600):
        assert (
            Dataset(
                frame(
                    isolated_spark,
                    "readings",
                    make_regular_readings("A", generate_daily_cycle(n)),
                )
            ).lines.instants.count()
            == n
        )
    assert task_counts == [
        max(n, session.parallelism(isolated_spark)) for n in (30, 60)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "baseline_metrics_observed_only",
        "batch_assignment",
        "compare_baselines_daily",
        "covariate_series",
        "hourly_bucket_series",
    ],
)
def test_large_input_splits_are_repartitioned_before_aggregation(
    spark, tmp_path, monkeypatch, name
):
    rows = [
        row
        for parameter in ("pm25", "o3")
        for row in make_regular_readings(
            "A", generate_daily_cycle(300), step=24 * HOUR, parameter=parameter
        )
    ]
    isolated_spark = spark.newSession()
    folder = write_tables(tmp_path, {"readings": rows * 2})
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    expected = list(map(tuple, all_queries()[name](isolated_spark, folder).collect()))

    aggregated_dfs = []
    original_with_utc_time = cleaning.with_utc_time
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        cleaning,
        "with_utc_time",
        lambda df, text: aggregated_dfs.append(df) or original_with_utc_time(df, text),
    )
    assert_same_rows(all_queries()[name](isolated_spark, folder), expected)
    assert expected and aggregated_dfs
    for df in aggregated_dfs:
        assert "Aggregate" not in get_executed_plan(df).rpartition("Exchange")[2]
        assert df.rdd.getNumPartitions() == max(12, session.parallelism(isolated_spark))


def test_skewed_timestamp_is_aggregated_across_multiple_tasks(spark):
    readings = frame(
        spark,
        "readings",
        [make_reading("A", START, float(value)) for value in range(400)],
    ).repartition(20)
    assert (
        cleaning.aggregate_readings(readings, tasks=10)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 5
    )
    assert_same_rows(
        cleaning.mean_by_timestamp(readings, tasks=10).select("n_readings", "value"),
        [(400, 199.5)],
    )
