"""Baseline forecasts for benchmarking the networks.

Each takes a series with splits assigned and returns *forecasts*: ``(keys, model, ts, actual, prediction, imputed)``.
Windows are row-based, so they span hours in an hourly series and days in a daily one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators.features import chronological_split
from hazecast.operators.metrics import PERSISTENCE, error_metrics
from hazecast.operators.skew import skew_aware_join, assign_overlapping_blocks
from hazecast.settings import CITY, DEFAULT_DATASET, TOLERANCE, DatasetSettings, Keys

DEFAULT_WINDOWS = (7, 30)
CANDIDATE_WINDOWS = (1, 2, 3, 7, 12, 24, 30)

_BLOCK_ROWS = 4_096

# Row offsets from the first test row, over the whole series or excluding the validation rows.
_TEST_OFFSET_EXPR = "idx - test_start"
_TRAIN_TEST_OFFSET_EXPR = (
    "CASE split WHEN 'train' THEN idx - val_start WHEN 'test' THEN idx - test_start END"
)

# Inclusive start and end offsets of the averaging window, relative to the target row.
WindowFrame = tuple[int, int]
_PERSISTENCE_FRAMES = {PERSISTENCE: (-1, -1)}


def _compute_window_means(
    series: DataFrame, keys: Keys, position_expr: str, frames: Mapping[str, WindowFrame]
) -> DataFrame:
    """Compute each model's rolling mean for rows with a non-negative position, skipping incomplete frames.

    All frames share one shuffle, which partitions each series into blocks that include their lookback rows.
    """
    lookback = -min(start for start, _ in frames.values())
    df = series.selectExpr(
        *keys, "ts", "value", "imputed", "split", f"{position_expr} AS position"
    )
    window_spec = f"PARTITION BY {', '.join(keys)}, block ORDER BY position"

    def build_mean_expr(start: int, end: int) -> str:
        avg_expr = f"avg(value) OVER ({window_spec} ROWS BETWEEN {-start} PRECEDING AND {-end} PRECEDING)"
        return f"IF(row_number() OVER ({window_spec}) > {-start}, {avg_expr}, NULL)"

    map_entries = ", ".join(
        f"'{model}', {build_mean_expr(*frame)}" for model, frame in frames.items()
    )
    return (
        assign_overlapping_blocks(df, "position", _BLOCK_ROWS, lookback, "block")
        .selectExpr("*", f"map({map_entries}) AS means")
        .filter(f"position >= block * {_BLOCK_ROWS}")
        .selectExpr("*", "value AS actual", "explode(means) AS (model, prediction)")
        .filter("prediction IS NOT NULL")
    )


def _select_forecast_columns(df: DataFrame, keys: Keys) -> DataFrame:
    return df.select(*keys, "model", "ts", "actual", "prediction", "imputed")


def _moving_average_frames(
    windows: Sequence[int], causal: bool
) -> dict[str, WindowFrame]:
    if min(windows) < 1:
        raise ValueError("a window needs at least one row")
    return {f"MA{size}": (-size, -1) if causal else (1 - size, 0) for size in windows}


def persistence_forecast(series: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Predict the previous test value (``PERSISTENCE``). A series' first test row gets no forecast."""
    return _select_forecast_columns(
        _compute_window_means(
            series.filter("split = 'test'"),
            keys,
            _TEST_OFFSET_EXPR,
            _PERSISTENCE_FRAMES,
        ),
        keys,
    )


def moving_average_forecast(
    series: DataFrame,
    keys: Keys = CITY,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    causal: bool = False,
) -> DataFrame:
    """Predict each test row as the mean of a complete window of rows (``MA<window>``).

    The standard baseline's window includes the target, so leakage understates its error. It also skips
    the validation split, extending from the test rows directly into the training rows. With ``causal``,
    the window covers the rows just before the target, regardless of split, as a real forecast would.
    """
    position_expr = _TEST_OFFSET_EXPR if causal else _TRAIN_TEST_OFFSET_EXPR
    return _select_forecast_columns(
        _compute_window_means(
            series, keys, position_expr, _moving_average_frames(windows, causal)
        ),
        keys,
    )


def mean_forecast(series: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Predict the training mean for every test row (``SMM``)."""
    train_means = (
        series.filter("split = 'train'")
        .groupBy(*keys)
        .agg(F.avg("value").alias("prediction"))
    )
    test_df = skew_aware_join(series.filter("split = 'test'"), train_means, keys)
    return _select_forecast_columns(
        test_df.selectExpr("*", "'SMM' AS model", "value AS actual"), keys
    )


def union_forecasts(*forecasts: DataFrame) -> DataFrame:
    """Union several models' forecasts, keeping only their common columns."""
    common_cols = [
        name
        for name in forecasts[0].columns
        if all(name in other.columns for other in forecasts)
    ]
    return reduce(DataFrame.union, [df.select(*common_cols) for df in forecasts])


def baseline_forecasts(series: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Compute the four standard baselines. Persistence and the moving averages share one window pass."""
    means = _compute_window_means(
        series,
        keys,
        _TRAIN_TEST_OFFSET_EXPR,
        _PERSISTENCE_FRAMES | _moving_average_frames(DEFAULT_WINDOWS, causal=False),
    )
    window_forecasts = means.filter(f"position > 0 OR model != '{PERSISTENCE}'")
    return union_forecasts(
        _select_forecast_columns(window_forecasts, keys), mean_forecast(series, keys)
    )


def search_windows(
    series: DataFrame, keys: Keys = CITY, windows: Sequence[int] = CANDIDATE_WINDOWS
) -> DataFrame:
    """Evaluate causal moving averages on the same targets and select a window by validation error only.

    On a tie, the smallest window is marked ``chosen``.
    """
    position_expr = f"idx - greatest(val_start, {max(windows)})"
    errors = _compute_window_means(
        series, keys, position_expr, {str(size): (-size, -1) for size in windows}
    ).selectExpr(
        *keys, "int(model) AS window_rows", "split", "abs(actual - prediction) AS error"
    )
    scores = errors.groupBy(*keys, "window_rows").agg(
        F.expr("count_if(split = 'val') AS n_val"),
        F.expr("count_if(split = 'test') AS n_test"),
        F.expr("avg(IF(split = 'val', error, NULL)) AS val_mae"),
        F.expr("avg(IF(split = 'test', error, NULL)) AS test_mae"),
    )
    series_window = Window.partitionBy(*keys)
    is_best = F.col("val_mae") <= F.min("val_mae").over(series_window) + TOLERANCE
    best_window_size = F.min(F.when(F.col("is_best"), F.col("window_rows"))).over(
        series_window
    )
    ranked = scores.filter("n_val > 0").withColumn("is_best", is_best)
    return ranked.withColumn("chosen", F.col("window_rows") == best_window_size).drop(
        "is_best"
    )


def backtest(
    series: DataFrame,
    keys: Keys = CITY,
    folds: int = 5,
    settings: DatasetSettings = DEFAULT_DATASET,
) -> DataFrame:
    """Compute baseline errors with an expanding window that grows by ``1 / folds`` of each series per fold."""
    replicated = series.selectExpr(
        "*", f"explode(sequence(1, {folds})) AS fold"
    ).selectExpr(
        *keys,
        "fold",
        "ts",
        "idx",
        "value",
        "imputed",
        "step",
        f"n_rows * fold DIV {folds} AS n_rows",
    )
    truncated = replicated.filter("idx < n_rows").selectExpr(
        "*", "ts + (n_rows - 1 - idx) * step AS last_ts"
    )
    fold_keys = [*keys, "fold", "last_ts"]
    return error_metrics(
        baseline_forecasts(chronological_split(truncated, settings), fold_keys),
        fold_keys,
    )
