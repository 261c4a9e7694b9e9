import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast import DatasetSettings
from hazecast.models.passes import get_epoch_permutation
from hazecast.operators import features, filling, grid, profiles, sequences
from hazecast.operators.cleaning import filter_parameter, mean_by_timestamp
from hazecast.operators.dataset import Dataset
from hazecast.queries import series as queries
from hazecast.queries import series_sql
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import (
    HOUR,
    NAN,
    START,
    frame,
    make_reading,
    make_regular_readings,
    generate_daily_cycle,
)


def build_unfiltered_timelines(spark, rows):
    return grid.build_timelines(
        mean_by_timestamp(filter_parameter(frame(spark, "readings", rows)))
    )


@pytest.fixture(scope="module")
def odd_dataset(spark, odd_folder):
    return queries.load_pm25_dataset(spark, odd_folder)


def test_cleans_resamples_and_interpolates_readings(spark):
    rows = [
        make_reading("A", "2024-03-01T09:00:00+09:00", 10.0),
        make_reading("A", "2024-03-01T00:00:00+00:00", 20.0, sensor=2),
        make_reading("A", START, 99.0, "pm10"),
        make_reading("A", "bad", 5.0),
        make_reading("A", START + HOUR, None),
        make_reading("A", START + 1.5 * HOUR, 1000.0),
        *[make_reading("A", START + 3 * HOUR, value) for value in (30.0, 30.0, 75.0)],
        *make_regular_readings("B", [None, 10.0, NAN, -999.0, 40.0, None]),
        *make_regular_readings("C", [None, None]),
    ]
    filled_rows = (
        filling.build_regular_series(build_unfiltered_timelines(spark, rows))
        .orderBy("city", "idx")
        .collect()
    )
    assert [row.value for row in filled_rows] == [
        15,
        25,
        35,
        45,
        10,
        10,
        20,
        30,
        40,
        40,
    ]
    assert [row.idx for row in filled_rows if not row.imputed] == [0, 3, 1, 4]


def test_two_hour_interval_is_detected_as_daily(spark):
    rows = make_regular_readings(
        "A", [1.0] * 3, step=timedelta(minutes=119)
    ) + make_regular_readings("B", [1.0] * 3, step=2 * HOUR)
    frequency_df = grid.detect_frequency(
        build_unfiltered_timelines(spark, rows + make_regular_readings("C", [1.0]))
    )
    assert_same_rows(
        frequency_df,
        [("A", 3, 7140.0, "H"), ("B", 3, 7200.0, "D"), ("C", 1, None, "D")],
    )


def test_min_history_filter_drops_or_raises_on_short_series(spark):
    timelines = build_unfiltered_timelines(
        spark,
        make_regular_readings("Enough", generate_daily_cycle(240))
        + make_regular_readings("Short", generate_daily_cycle(239)),
    )
    assert_same_rows(
        filling.build_regular_series(grid.filter_min_history(timelines))
        .groupBy("city")
        .count(),
        [("Enough", 240)],
    )
    with pytest.raises(ValueError, match="Short has 239"):
        grid.filter_min_history(timelines, on_short="error")


def reference_series(means: dict[int, float | None]) -> list[tuple]:
    minutes = sorted(means)
    step = (
        60 if len(minutes) > 1 and statistics.median(np.diff(minutes)) < 120 else 1440
    )
    grid_minutes = range(minutes[0], minutes[-1] + 1, step)
    observed = {
        minute: means[minute]
        for minute in grid_minutes
        if means.get(minute) is not None and means[minute] > -1
    }
    values = (
        np.interp(grid_minutes, list(observed), list(observed.values()))
        if observed
        else []
    )
    return [
        (START + timedelta(minutes=minute), float(value), minute not in observed)
        for minute, value in zip(grid_minutes, values)
    ]


STEP_STRATEGY = st.tuples(
    st.sampled_from([30, 60, 60, 60, 120, 180, 1440, 1440, 14_400]),
    st.sampled_from([None, -999.0, -1.0, -0.5, 3.0, 8.5]),
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(STEP_STRATEGY, min_size=1, max_size=25), min_size=25, max_size=25
    ),
    st.integers(1, 9),
)
def test_regular_series_matches_reference_for_any_block_size(
    spark, steps_per_city, block_rows
):
    means = {
        str(city_idx): dict(
            zip(
                np.cumsum([gap for gap, _ in steps]).tolist(),
                [value for _, value in steps],
            )
        )
        for city_idx, steps in enumerate(steps_per_city)
    }
    rows = [
        make_reading(city, START + timedelta(minutes=minute), value)
        for city in means
        for minute, value in means[city].items()
    ]
    filled_df = filling.build_regular_series(
        build_unfiltered_timelines(spark, rows[::-1]), block_rows
    ).select("city", "ts", "value", "imputed")
    assert_same_rows(
        filled_df,
        [(city, *row) for city in means for row in reference_series(means[city])],
    )


def test_handles_gaps_across_block_boundaries(odd_dataset, odd_folder):
    filled_df = filling.build_regular_series(odd_dataset.lines, block_rows=7).drop(
        "step", "n_rows"
    )
    assert_matches_sql(filled_df, odd_folder, series_sql.REGULAR_SERIES)
    assert_matches_sql(
        filling.find_gap_runs(odd_dataset.lines, block_rows=7),
        odd_folder,
        series_sql.GAP_RUNS,
    )


def test_gap_from_outlier_timestamp_is_filled_across_partitions(spark):
    outlier_ts = datetime(1900, 1, 1)
    filled_df = filling.build_regular_series(
        build_unfiltered_timelines(
            spark,
            [
                make_reading("A", outlier_ts, 0.0),
                *make_regular_readings("A", [10.0] * 5),
            ],
        )
    )
    partition_stats = (
        filled_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
        .collect()
    )
    gap_hours = (START - outlier_ts) // HOUR
    assert sum(row.n for row in partition_stats) == gap_hours + 5
    assert sum(row.total for row in partition_stats) == pytest.approx(
        5 * (gap_hours + 1) + 40
    )
    assert max(row.n for row in partition_stats) < gap_hours / 2


def test_split_points_use_binary_floating_point(spark):
    split_points_df = features.with_split_points(
        frame(spark, "n_rows bigint", [(720,), (240,), (90,), (1,)])
    )
    assert_same_rows(
        split_points_df, [(720, 503, 612), (240, 168, 204), (90, 62, 76), (1, 0, 0)]
    )


def test_scaler_uses_population_stddev_of_training_rows(spark):
    rows = [
        ("A", "train", 1.0),
        ("A", "train", 3.0),
        ("A", "test", 5.0),
        ("B", "train", 4.0),
        ("B", "val", 9.0),
    ]
    rows = frame(
        spark, "city string, split string, x double", [*rows, ("C", "test", 1.0)]
    )
    scaler_df = features.fit_scaler(rows, features=["x"])
    assert_same_rows(
        features.explode_scaler(scaler_df),
        [("A", "x", 2, 2.0, 1.0), ("B", "x", 1, 4.0, 1.0)],
    )
    scaled_df = features.apply_scaler(
        rows.where("split != 'train'"), scaler_df, features=["x"]
    )
    assert_same_rows(scaled_df, [("A", "test", 3.0), ("B", "val", 5.0)])


@pytest.mark.parametrize("chunk_size", [5, 24, 100])
def test_samples_are_independent_of_chunk_size(odd_dataset, odd_folder, chunk_size):
    chunks_df = sequences.build_sequence_chunks(
        odd_dataset.scaled(), chunk_size=chunk_size
    )
    assert_matches_sql(
        sequences.sliding_sequences(chunks_df), odd_folder, series_sql.SLIDING_SEQUENCES
    )


def test_dataset_applies_custom_settings(spark):
    dataset = Dataset(
        frame(
            spark,
            "readings",
            make_regular_readings("A", generate_daily_cycle(40), parameter="o3"),
        ),
        settings=DatasetSettings("o3", 4, 0.5, 0.25),
    )
    summary_df = profiles.sequence_summary(
        dataset.series, sequences.sliding_sequences(dataset.chunks())
    )
    expected = [("train", 20, 16, False), ("val", 10, 6, False), ("test", 10, 6, True)]
    assert_same_rows(
        summary_df.select("split", "n_rows", "n_sequences", "small_test"), expected
    )


def test_dataset_rejects_multiple_pollutants(spark):
    with pytest.raises(ValueError, match="parameter"):
        Dataset(
            frame(spark, "readings", make_regular_readings("A", [1.0])),
            settings=DatasetSettings(("pm25", "o3")),
        )


def test_batch_assignment_matches_trainer(spark, odd_folder):
    assignments_pdf = (
        queries.batch_assignment(spark, odd_folder)
        .withColumn("seed", sequences.series_seed(0))
        .toPandas()
    )
    samples = fetch_sql_rows(
        odd_folder, f"SELECT city, ts, split FROM ({series_sql.SLIDING_SEQUENCES})"
    )
    assert sorted(
        assignments_pdf[["city", "ts", "split"]].itertuples(index=False, name=None)
    ) == sorted(samples * 2)
    for (_, split, epoch), group in assignments_pdf.sort_values("ts").groupby(
        ["city", "split", "epoch"]
    ):
        n = len(group)
        order = (
            get_epoch_permutation(n, group.seed.iloc[0], epoch)
            if split == "train"
            else np.arange(n)
        )
        assert group.sample_idx.tolist() == list(range(n))
        assert group.batch.to_numpy()[order].tolist() == [
            position // 32 for position in range(n)
        ]
        assert set(group.n_batches) == {-(-n // 32)}
    first_epoch_order, second_epoch_order = (
        tuple(get_epoch_permutation(64, 1, epoch)) for epoch in (1, 2)
    )
    assert len({first_epoch_order, second_epoch_order, tuple(range(64))}) == 3


def test_approximate_profile_is_within_error_bounds(spark, odd_folder, medium_folder):
    for folder in (odd_folder, medium_folder):
        exact_stats = fetch_sql_rows(
            folder,
            f"""{series_sql.CLEAN}
            SELECT city, parameter, count(*), count(DISTINCT ts), list(value ORDER BY value) FILTER (value IS NOT NULL)
            FROM timed WHERE ts IS NOT NULL AND parameter IN ('pm25', 'pm10', 'no2', 'o3') GROUP BY ALL""",
        )
        profile = {
            (row.city, row.parameter): row
            for row in queries.approx_readings_profile(spark, folder).collect()
        }
        assert len(profile) == len(exact_stats)
        for city, parameter, n_rows, n_timestamps, values in exact_stats:
            row, n = profile[city, parameter], len(values or [])
            assert (row.n_rows, row.n_values) == (n_rows, n)
            assert row.approx_instants == pytest.approx(n_timestamps, rel=0.05, abs=2)
            for p, approx_quantile in ((0.5, row.p50), (0.95, row.p95)):
                low, high = (
                    np.clip(
                        [np.floor((p - 0.01) * n), np.ceil((p + 0.01) * n)], 1, n
                    ).astype(int)
                    - 1
                )
                assert (
                    values[low] <= approx_quantile <= values[high]
                    if n
                    else approx_quantile is None
                )
