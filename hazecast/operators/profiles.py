"""Data profiling for each pipeline stage, including the reasons why a series is excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import finite_or_null
from hazecast.operators.cleaning import clean_readings, is_parameter, with_utc_time
from hazecast.operators.dataset import Dataset
from hazecast.operators.features import SPLITS, with_split_points
from hazecast.operators.grid import frequency_code, grid_coverage
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize
from hazecast.settings import CITY, ERROR_CODE_CEILING, PM25, POLLUTANTS, Keys

SENSOR_KEY: Keys = ("city", "sensor_id")
QUALITY_LABELS = ("other_parameter", "bad_time", "no_value", "error_code", "good")
MIN_TEST_SAMPLES = 10
LATE_AFTER_HOURS = 72


def sensor_coverage(readings: DataFrame) -> DataFrame:
    """List the years each sensor has data for, along with its city's sensor and row counts."""
    yearly_counts = readings.groupBy(*SENSOR_KEY, "year").count()
    sensor_stats = materialize(
        yearly_counts.groupBy(*SENSOR_KEY).agg(
            F.expr(
                "array_join(CAST(sort_array(collect_list(year)) AS array<string>), ', ') AS years"
            ),
            F.expr("sum(count) AS sensor_rows"),
        )
    )
    city_stats = sensor_stats.groupBy("city").agg(
        F.expr("count(*) AS n_sensors"), F.expr("sum(sensor_rows) AS n_rows")
    )
    return skew_aware_join(sensor_stats, city_stats, CITY)


def classify_readings(readings: DataFrame, parameter: str = PM25) -> DataFrame:
    """Add the UTC timestamp ``ts`` and a ``quality`` label: the first failed check, or ``good``."""
    matches_parameter = is_parameter(parameter).eqNullSafe(True)
    timestamped = with_utc_time(readings, F.when(matches_parameter, F.col("datetime")))
    return timestamped.withColumn(
        "quality",
        F.when(~matches_parameter, "other_parameter")
        .when(F.col("ts").isNull(), "bad_time")
        .when(finite_or_null("value").isNull(), "no_value")
        .when(F.col("value") <= ERROR_CODE_CEILING, "error_code")
        .otherwise("good"),
    )


def sensor_quality(classified: DataFrame) -> DataFrame:
    """Count each sensor's readings by quality label, plus duplicates and late arrivals among timestamped rows."""
    count_conditions = {"n_rows": "true"} | {
        f"n_{label}": f"quality = '{label}'" for label in QUALITY_LABELS
    }
    timestamp_counts = classified.groupBy(*SENSOR_KEY, "ts").agg(
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ],
        F.expr("greatest(count(ts) - 1, 0) AS n_repeats"),
        F.expr(
            f"count_if(arrived_at > ts + INTERVAL {LATE_AFTER_HOURS} HOURS) AS n_late"
        ),
    )
    return timestamp_counts.groupBy(*SENSOR_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in (*count_conditions, "n_repeats", "n_late")
        ]
    )


def approx_readings_profile(
    readings: DataFrame, parameters: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Estimate counts and percentiles per city and pollutant in a single pass, using mergeable sketches."""
    profile = (
        clean_readings(readings, parameters)
        .groupBy("city", "parameter")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(value) AS n_values"),
            # 2^14 HLL registers give a standard error of 0.8%; the quantiles have a rank error of at most 0.1%.
            F.expr(
                "hll_sketch_estimate(hll_sketch_agg(xxhash64(ts), 14)) AS approx_instants"
            ),
            F.expr("percentile_approx(value, array(0.5, 0.95), 1000) AS levels"),
        )
    )
    return profile.selectExpr(
        "* EXCEPT (levels)", "levels[0] AS p50", "levels[1] AS p95"
    )


def series_profile(dataset: Dataset) -> DataFrame:
    """Return each series' time range and row count per stage (raw, pollutant-filtered, averaged, gap-filled)."""
    keys = list(dataset.keys)
    raw_counts = dataset.readings.groupBy(*keys).agg(
        F.count("*").alias("n_raw"),
        F.count_if(is_parameter(dataset.settings.parameter)).alias("n_selected"),
    )
    return raw_counts.join(grid_coverage(dataset.lines), keys, "left").selectExpr(
        *keys,
        "n_raw",
        "n_selected",
        "coalesce(n_instants, 0) AS n_instants",
        "IF(n_known > 0, n_rows, 0) AS n_filled",
        "start AS first_ts",
        "end AS last_ts",
    )


def history_status(
    dataset: Dataset, expected_keys: DataFrame | None = None
) -> DataFrame:
    """Report whether each series can be forecast: ``ok``, or the first failed check.

    Covers every key in the readings, plus any in ``expected_keys`` that have no readings.
    """
    keys = list(dataset.keys)
    sequence_length = dataset.settings.sequence_length
    all_keys = (
        dataset.members
        if expected_keys is None
        else dataset.members.union(expected_keys.select(*keys)).distinct()
    )
    coverage = all_keys.join(grid_coverage(dataset.lines), keys, "left").fillna(
        {"n_instants": 0}
    )
    status = f"""
        CASE WHEN n_instants = 0 THEN 'no_readings'
             WHEN NOT passes_gate THEN 'too_short'
             WHEN n_known = 0 THEN 'no_values'
             WHEN least(val_start, test_start - val_start, n_rows - test_start) <= {sequence_length} THEN 'no_sequences'
             ELSE 'ok' END AS status"""
    flagged = with_split_points(coverage, dataset.settings).withColumn(
        "passes_gate", dataset.lines.passes_gate()
    )
    return flagged.selectExpr(*keys, "n_instants", "passes_gate", status)


def count_off_grid_readings(dataset: Dataset) -> DataFrame:
    """Count the timestamps and values dropped from each series because they fall between grid timestamps."""
    coverage = grid_coverage(dataset.lines).filter(dataset.lines.passes_gate())
    lost_share = F.try_divide("n_values_lost", "n_values").alias("lost_share")
    return coverage.select(
        *dataset.keys,
        frequency_code(),
        "n_instants",
        "n_off_grid",
        "n_values",
        "n_values_lost",
        lost_share,
    )


def split_summary(series: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Return the row count and time range of each non-empty split."""
    return series.groupBy(*keys, "split").agg(
        F.count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def sequence_summary(
    series: DataFrame, sequences: DataFrame, keys: Keys = CITY
) -> DataFrame:
    """Count rows and samples in all three splits of each series, flagging test sets too small to be reliable."""
    split_key = [*keys, "split"]
    split_sizes = (
        series.groupBy(*split_key)
        .agg(
            F.expr("struct(count(*) AS n_rows, count_if(imputed) AS n_imputed) AS size")
        )
        .groupBy(*keys)
        .agg(F.expr("map_from_entries(collect_list(struct(split, size))) AS sizes"))
        .withColumn("split", F.explode(F.lit(list(SPLITS))))
        .selectExpr(
            *split_key,
            "sizes[split].n_rows AS n_rows",
            "sizes[split].n_imputed AS n_imputed",
        )
    )
    sample_stats = sequences.groupBy(*split_key).agg(
        F.count("*").alias("n_sequences"),
        F.min("ts").alias("first_target_ts"),
        F.max("ts").alias("last_target_ts"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
    )
    summary = split_sizes.join(sample_stats, split_key, "left").fillna(
        0, ["n_rows", "n_imputed", "n_sequences"]
    )
    return summary.withColumn(
        "small_test", F.expr(f"split = 'test' AND n_sequences < {MIN_TEST_SAMPLES}")
    )
