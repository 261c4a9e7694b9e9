"""Resampling of readings: hourly means, daily means, and covariates aligned to a series' grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import is_finite
from hazecast.functions.times import DAY, HOUR, start_of_day, start_of_hour
from hazecast.operators.cleaning import (
    filter_parameter,
    merge_totals,
    aggregate_readings,
    mean_by_timestamp,
)
from hazecast.operators.filling import fill_gaps
from hazecast.operators.grid import Timelines, with_grid_position, build_timelines
from hazecast.session import materialize, configure_grouping_tasks
from hazecast.settings import CITY, ERROR_CODE_CEILING, Keys

COVARIATES = ("pm10", "no2", "o3", "temperature", "humidity", "wind_speed")

# Sub-zero temperatures are valid, so only values of -999 and below are treated as error codes.
_TEMPERATURE_ERROR_CEILING = -999.0


def drop_error_codes(readings: DataFrame) -> DataFrame:
    """Keep the readings whose value is finite and not an error code."""
    error_ceiling = F.when(
        F.col("parameter") == "temperature", _TEMPERATURE_ERROR_CEILING
    ).otherwise(ERROR_CODE_CEILING)
    return readings.filter(is_finite("value") & (F.col("value") > error_ceiling))


def hourly_timelines(readings: DataFrame, keys: Keys = CITY) -> Timelines:
    """Resample readings to means per UTC hour, so that no reading falls between grid timestamps."""
    n_tasks = configure_grouping_tasks(readings)
    bucketed_totals = aggregate_readings(readings, keys, n_tasks).withColumn(
        "ts", start_of_hour(F.col("ts"))
    )
    return build_timelines(merge_totals(bucketed_totals, keys, n_tasks), keys, HOUR)


def daily_timelines(readings: DataFrame, keys: Keys = CITY) -> Timelines:
    """Resample readings to means per UTC day. Error codes are dropped first, as one would corrupt a day's mean."""
    n_tasks = configure_grouping_tasks(readings)
    bucketed_totals = aggregate_readings(
        drop_error_codes(readings), keys, n_tasks
    ).withColumn("ts", start_of_day(F.col("ts")))
    return build_timelines(merge_totals(bucketed_totals, keys, n_tasks), keys, DAY)


def with_covariates(
    series: DataFrame,
    timelines: Timelines,
    readings: DataFrame,
    covariates: Sequence[str] = COVARIATES,
) -> DataFrame:
    """Add a gap-filled column per covariate, and ``n_observed``, the number of covariates observed at each timestamp.

    Each covariate is filled as a separate series on the grid of ``timelines``. A covariate with no
    observations on that grid stays null.
    """
    keys = list(timelines.keys)
    covariate_keys = [*timelines.keys, "parameter"]
    covariate_readings = filter_parameter(readings, covariates)
    means = mean_by_timestamp(
        drop_error_codes(covariate_readings),
        covariate_keys,
        configure_grouping_tasks(covariate_readings),
    )
    observed = with_grid_position(
        materialize(means.select(*covariate_keys, "ts", "value")), timelines
    ).filter("idx IS NOT NULL")
    pivot_columns = [
        F.max(F.when(F.col("parameter") == name, F.col("value"))).alias(name)
        for name in covariates
    ]
    pivoted = (
        fill_gaps(observed, timelines, covariate_keys)
        .groupBy(*keys, "idx")
        .agg(*pivot_columns, F.expr("int(count_if(NOT imputed)) AS n_observed"))
    )
    return series.join(pivoted, [*keys, "idx"], "left").fillna({"n_observed": 0})
