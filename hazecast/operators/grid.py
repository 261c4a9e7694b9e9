"""Hourly or daily time grids for irregular timestamps.

Timestamps are only sorted within a (series, week) partition. Gaps that cross week boundaries are
computed from one summary row per week.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.times import DAY, HOUR, interval_to_seconds
from hazecast.operators.skew import skew_aware_join, exact_quantiles
from hazecast.session import materialize, parallelism
from hazecast.settings import CITY, DEFAULT_DATASET, ERROR_CODE_CEILING, Keys

# Long series are split into blocks of this many grid rows, each processed by one task.
BLOCK_ROWS = 65_536

# A series is hourly if its median gap is below this threshold, and daily otherwise.
_HOURLY_BELOW = "INTERVAL '7200' SECOND"
_SHORT = f"IF(gap < {_HOURLY_BELOW}, gap, NULL)"
_LONG = f"IF(gap >= {_HOURLY_BELOW}, gap, NULL)"


@dataclass(frozen=True)
class Timelines:
    """The timestamped rows (``instants``) and grid definitions (``axes``) of a set of series.

    ``axes`` has one row per series: ``n_instants``, the first and last timestamps as ``start`` and
    ``end``, the grid ``step`` and the grid length ``n_rows``. The grid starts at the first timestamp,
    without rounding. Only series with at least ``min_instants`` timestamps are aligned to their grid.
    """

    keys: Keys
    instants: DataFrame
    axes: DataFrame
    min_instants: int = 0

    def passes_gate(self) -> Column:
        return F.expr(f"n_instants >= {self.min_instants}")


def _with_gap_from_previous_week(weekly_summary: DataFrame, keys: Keys) -> DataFrame:
    return weekly_summary.withColumn(
        "gap",
        F.col("first") - F.lag("last").over(Window.partitionBy(*keys).orderBy("week")),
    )


def with_gaps(instants: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Add ``gap``, the interval since the previous timestamp in the same series and week."""
    return instants.withColumn(
        "gap",
        F.col("ts") - F.lag("ts").over(Window.partitionBy(*keys, "week").orderBy("ts")),
    )


def summarize_weeks(instants: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Aggregate timestamps and their gaps per series and week, as input for :func:`build_axes_from_weeks`."""
    return instants.groupBy(*keys, "week").agg(
        F.expr("count(*) AS n"),
        F.expr("min(ts) AS first"),
        F.expr("max(ts) AS last"),
        F.expr(f"count({_SHORT}) AS n_short"),
        F.expr(f"max({_SHORT}) AS longest_short"),
        F.expr(f"min({_LONG}) AS shortest_long"),
    )


def build_axes_from_weeks(
    weekly_summary: DataFrame, keys: Keys = CITY, step: str | None = None
) -> DataFrame:
    """Build the time axis of each series. If ``step`` is omitted, infer it without computing a median.

    The median gap is short (below the hourly threshold) if more than half of the gaps are. If exactly
    half are, it is the mean of the longest short gap and the shortest long gap. All three statistics
    can be merged across weeks.
    """
    short_gap_margin = f"2 * (sum(n_short) + count({_SHORT})) - (sum(n) - 1)"
    middle_gaps_sum = (
        f"max(greatest(longest_short, {_SHORT})) + min(least(shortest_long, {_LONG}))"
    )
    is_hourly = f"{short_gap_margin} > 0 OR ({short_gap_margin} = 0 AND {middle_gaps_sum} < 2 * {_HOURLY_BELOW})"
    return (
        _with_gap_from_previous_week(weekly_summary, keys)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n_instants"),
            F.expr("min(first) AS start"),
            F.expr("max(last) AS end"),
            F.expr(step or f"IF({is_hourly}, {HOUR}, {DAY})").alias("step"),
        )
        .selectExpr("*", "(end - start) DIV step + 1 AS n_rows")
    )


def build_timelines(
    instants: DataFrame, keys: Keys = CITY, step: str | None = None
) -> Timelines:
    """Build timelines for the series in ``instants``. ``step`` is ``HOUR`` or ``DAY``, and is inferred by default."""
    instants = materialize(with_gaps(instants, keys))
    return Timelines(
        keys,
        instants,
        materialize(build_axes_from_weeks(summarize_weeks(instants, keys), keys, step)),
    )


def filter_min_history(
    timelines: Timelines,
    min_instants: int = DEFAULT_DATASET.min_instants,
    on_short: Literal["drop", "error"] = "drop",
) -> Timelines:
    """Exclude series with too few distinct timestamps. Null-valued and off-grid timestamps also count."""
    filtered = replace(timelines, min_instants=min_instants)
    if on_short == "error" and (
        short_series := timelines.axes.filter(~filtered.passes_gate()).first()
    ):
        series_name = ", ".join(str(short_series[key]) for key in timelines.keys)
        raise ValueError(
            f"{series_name} has {short_series.n_instants} instants, but {min_instants} are needed"
        )
    return filtered


def detect_frequency(timelines: Timelines) -> DataFrame:
    """Return the exact median gap between timestamps and the frequency (``H`` or ``D``) of each series."""
    keys = list(timelines.keys)
    week_bounds = timelines.instants.groupBy(*keys, "week").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    gaps = timelines.instants.select(*keys, "gap").unionByName(
        _with_gap_from_previous_week(week_bounds, keys).select(*keys, "gap")
    )
    gap_counts = materialize(
        gaps.groupBy(*keys, "gap")
        .count()
        .withColumn("gap", interval_to_seconds(F.col("gap")))
    )
    medians = exact_quantiles(
        gap_counts, keys, "gap", {"median_gap_seconds": 0.5}, weight="count"
    )
    return timelines.axes.join(medians, keys, "left").select(
        *keys, "n_instants", "median_gap_seconds", frequency_code()
    )


def frequency_code() -> Column:
    """Return a ``freq`` column that maps ``step`` to ``H`` or ``D``."""
    return F.expr(f"IF(step = {HOUR}, 'H', 'D') AS freq")


def with_grid_position(df: DataFrame, timelines: Timelines) -> DataFrame:
    """Join timestamped rows to their series axis and add the grid index ``idx``, null for off-grid rows."""
    with_axis = skew_aware_join(df, timelines.axes, timelines.keys).filter(
        timelines.passes_gate()
    )
    grid_index = "(ts - start) DIV step"
    is_on_grid = f"ts BETWEEN start AND end AND ({grid_index}) * step = ts - start"
    return with_axis.selectExpr("*", f"IF({is_on_grid}, {grid_index}, NULL) AS idx")


def is_valid_grid_value() -> Column:
    """Return a predicate for indexed rows that are on the grid and have a value that is not an error code."""
    return F.expr(f"idx IS NOT NULL AND value > {ERROR_CODE_CEILING}D")


def build_time_grid(timelines: Timelines) -> DataFrame:
    """Generate one row per series and grid timestamp: ``(keys, ts, idx, step)``."""
    blocks = timelines.axes.filter(timelines.passes_gate()).selectExpr(
        "*", f"explode(sequence(0L, n_rows - 1, {BLOCK_ROWS})) AS first"
    )
    return (
        blocks.repartition(parallelism(blocks.sparkSession), *timelines.keys, "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {BLOCK_ROWS}, n_rows) - 1)) AS idx",
        )
        .selectExpr(*timelines.keys, "start + idx * step AS ts", "idx", "step")
    )


def align_to_grid(timelines: Timelines) -> DataFrame:
    """Left-join the mean values onto the grid by exact timestamp. Off-grid timestamps are dropped."""
    means = timelines.instants.select(
        *timelines.keys, "ts", "value", F.lit(True).alias("has_instant")
    )
    return (
        build_time_grid(timelines)
        .join(means, [*timelines.keys, "ts"], "left")
        .fillna({"has_instant": False})
    )


def grid_coverage(timelines: Timelines) -> DataFrame:
    """Return the axes with counts of retained and dropped data, null for series below the minimum history."""
    coverage_counts = (
        with_grid_position(timelines.instants, timelines)
        .groupBy(*timelines.keys)
        .agg(
            F.count_if(is_valid_grid_value()).alias("n_known"),
            F.expr("count_if(idx IS NULL) AS n_off_grid"),
            F.expr("sum(n_values) AS n_values"),
            F.expr("sum(IF(idx IS NULL, n_values, 0)) AS n_values_lost"),
        )
    )
    return timelines.axes.join(coverage_counts, list(timelines.keys), "left")
