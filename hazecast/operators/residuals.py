"""Data for forecast and residual charts. A residual is actual minus prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators.metrics import (
    NETWORK_MODEL,
    is_finite_forecast,
    filter_common_timestamps,
)
from hazecast.operators.skew import (
    skew_aware_join,
    exact_quantiles,
    top_n_per_group,
    with_row_number,
)
from hazecast.session import materialize
from hazecast.settings import CITY, Keys

CHART_STEPS = 1_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_residuals(forecasts: DataFrame) -> DataFrame:
    """Drop non-finite forecasts and add a ``residual`` column."""
    return forecasts.filter(is_finite_forecast()).withColumn(
        "residual", F.col("actual") - F.col("prediction")
    )


def residual_series(forecasts: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Return each residual with its prediction and ``step``, the 0-based row number per series and model."""
    residuals = compute_residuals(forecasts).select(
        *keys, "model", "ts", "prediction", "residual"
    )
    numbered = with_row_number(residuals, [*keys, "model"], ["ts"], "step")
    return numbered.select(*keys, "model", "ts", "step", "prediction", "residual")


def with_actual_range(df: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Add the minimum and maximum actual per series, the endpoints of a chart's perfect-prediction line."""
    series_window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "line_lo": F.min("actual").over(series_window),
            "line_hi": F.max("actual").over(series_window),
        }
    )


def prediction_head(
    forecasts: DataFrame,
    keys: Keys = CITY,
    n: int = CHART_STEPS,
    model: str = NETWORK_MODEL,
) -> DataFrame:
    """Return one model's first ``n`` actual and predicted values for each series."""
    head = top_n_per_group(
        forecasts.filter(is_finite_forecast() & (F.col("model") == model)),
        keys,
        ["ts"],
        n,
        "step",
    )
    return with_actual_range(
        head.select(*keys, "step", "ts", "actual", "prediction"), keys
    )


def predictions_at_common_timestamps(
    forecasts: DataFrame, keys: Keys = CITY
) -> DataFrame:
    """Return forecasts at timestamps common to all models of a series, with ``step`` and the range of the actuals."""
    finite_forecasts = forecasts.filter(is_finite_forecast())
    model_counts = finite_forecasts.groupBy(*keys).agg(
        F.count_distinct("model").alias("n_models")
    )
    common_forecasts = materialize(
        filter_common_timestamps(
            skew_aware_join(finite_forecasts, model_counts, keys),
            keys,
            F.col("n_models"),
        )
    )
    actual_ranges = common_forecasts.groupBy(*keys).agg(
        F.min("actual").alias("line_lo"), F.max("actual").alias("line_hi")
    )
    numbered = with_row_number(common_forecasts, [*keys, "model"], ["ts"], "step")
    return skew_aware_join(
        numbered.select(*keys, "model", "step", "ts", "actual", "prediction"),
        actual_ranges,
        keys,
    )


def common_prediction_head(
    forecasts: DataFrame, keys: Keys = CITY, n: int = CHART_STEPS
) -> DataFrame:
    """Truncate all models' forecasts to the length of the shortest, at most ``n``, for plotting them together.

    Models start at different times, so the same ``step`` may refer to different timestamps.
    """
    finite_forecasts = forecasts.filter(is_finite_forecast())
    heads = top_n_per_group(finite_forecasts, [*keys, "model"], ["ts"], n, "step")
    truncated = (
        heads.withColumn("own", F.count("*").over(Window.partitionBy(*keys, "model")))
        .withColumn("shortest", F.min("own").over(Window.partitionBy(*keys)))
        .filter("step < shortest")
    )
    return with_actual_range(
        truncated.select(*keys, "model", "step", "ts", "actual", "prediction"), keys
    )


def residual_stats(forecasts: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Compute the mean, population standard deviation, min, max and exact median absolute residual per model."""
    group_keys = [*keys, "model"]
    return exact_quantiles(
        compute_residuals(forecasts).select(
            *group_keys, "ts", "residual", F.abs("residual").alias("size")
        ),
        group_keys,
        "size",
        {"median_abs_residual": 0.5},
        beside=[
            F.count("*").alias("n"),
            F.avg("residual").alias("mean_residual"),
            F.stddev_pop("residual").alias("std_residual"),
            F.min("residual").alias("min_residual"),
            F.max("residual").alias("max_residual"),
        ],
    )


def residual_histogram(
    forecasts: DataFrame, keys: Keys = CITY, bins: int = 30
) -> DataFrame:
    """Count residuals in equal-width bins over each model's own range, including empty bins.

    The last bin includes its upper bound. A zero-width range is padded by 0.5 on each side.
    """
    group_keys = [*keys, "model"]
    residuals = compute_residuals(forecasts)
    padding = "IF(min(residual) = max(residual), 0.5D, 0D)"
    ranges = materialize(
        residuals.groupBy(*group_keys).agg(
            F.expr(f"min(residual) - {padding} AS lo"),
            F.expr(f"max(residual) + {padding} AS hi"),
        )
    )
    bin_number = f"int(least(floor(try_divide(residual - lo, hi - lo) * {bins}) + 1, {bins})) AS bin"
    binned = skew_aware_join(residuals, ranges, group_keys).selectExpr(
        *group_keys, "lo", "hi", bin_number, "1 AS n"
    )
    empty_bins = ranges.selectExpr(
        *group_keys, "lo", "hi", f"explode(sequence(1, {bins})) AS bin", "0 AS n"
    )
    counts = (
        binned.union(empty_bins)
        .groupBy(*group_keys, "lo", "hi", "bin")
        .agg(F.sum("n").alias("n"))
    )
    return counts.selectExpr(
        *group_keys,
        "bin",
        f"lo + (bin - 1) * (hi - lo) / {bins} AS bin_lo",
        f"lo + bin * (hi - lo) / {bins} AS bin_hi",
        "n",
    )


def _with_boxplot_stats(
    forecasts: DataFrame, keys: Keys, iqr_multiplier: float
) -> DataFrame:
    group_keys = [*keys, "model"]
    residuals = compute_residuals(forecasts).select(*group_keys, "ts", "residual")
    quartiles = exact_quantiles(
        residuals, group_keys, "residual", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    max_whisker_length = (F.col("q3") - F.col("q1")) * iqr_multiplier
    is_inlier = F.col("residual").between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return skew_aware_join(residuals, quartiles, group_keys).withColumn(
        "within", is_inlier
    )


def residual_boxplot(
    forecasts: DataFrame,
    keys: Keys = CITY,
    iqr_multiplier: float = 1.5,
    list_outliers: bool = True,
) -> DataFrame:
    """Compute exact quartiles, and whiskers at the furthest residuals within ``iqr_multiplier`` * IQR of the box.

    ``outliers`` collects the remaining residuals into one array. If a series has too many outliers to
    fit in a row, disable ``list_outliers`` and use :func:`residual_outliers` instead.
    """
    outlier_aggs = (
        [F.expr("sort_array(collect_list(IF(within, NULL, residual))) AS outliers")]
        if list_outliers
        else []
    )
    return (
        _with_boxplot_stats(forecasts, keys, iqr_multiplier)
        .groupBy(*keys, "model")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(residual) AS mean_residual"),
            *[F.max(quartile).alias(quartile) for quartile in ("q1", "q2", "q3")],
            F.expr("min(least(IF(within, residual, NULL), q1)) AS whisker_lo"),
            F.expr("max(greatest(IF(within, residual, NULL), q3)) AS whisker_hi"),
            F.expr("count_if(NOT within) AS n_outliers"),
            *outlier_aggs,
        )
    )


def residual_outliers(
    forecasts: DataFrame, keys: Keys = CITY, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return one row per residual outside the whiskers, with its timestamp."""
    return (
        _with_boxplot_stats(forecasts, keys, iqr_multiplier)
        .filter("NOT within")
        .select(*keys, "model", "ts", "residual")
    )


def approx_residual_quantiles(
    forecasts: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate prediction intervals from each model's pooled residual quantiles, with rank error up to ``1 / accuracy``."""
    approx_quantiles = F.percentile_approx(
        "residual", [percent / 100 for percent in PERCENTILES], accuracy
    )
    pooled = (
        compute_residuals(forecasts)
        .groupBy("model")
        .agg(F.count("*").alias("n"), approx_quantiles.alias("residual"))
    )
    percentile_pairs = F.inline(
        F.arrays_zip(F.lit(list(PERCENTILES)).alias("percent"), "residual")
    )
    return pooled.select("model", "n", percentile_pairs).select(
        "model", "percent", "n", "residual"
    )
