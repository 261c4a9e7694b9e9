"""Forecast error metrics and model comparison.

A *forecasts* DataFrame has ``(keys, model, ts, actual, prediction)``; *metrics* has one row per key and model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.numbers import is_finite, percent_improvement
from hazecast.operators.skew import exact_quantiles
from hazecast.session import materialize
from hazecast.settings import CITY, TOLERANCE, Keys

NETWORK_MODEL = "LSTM"
PERSISTENCE = "PERSISTENCE"
# This order is used both to list models in reports and to break ties.
MODELS = (NETWORK_MODEL, PERSISTENCE, "MA7", "MA30", "SMM")


def model_order() -> Column:
    """Return the model's 1-based position in :data:`MODELS`, or null for an unknown model."""
    quoted_names = ", ".join(f"'{name}'" for name in MODELS)
    return F.expr(f"int(nullif(array_position(array({quoted_names}), model), 0))")


def is_finite_forecast() -> Column:
    return is_finite("actual") & is_finite("prediction")


def error_metrics(forecasts: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse`` and ``r2`` for each model, ignoring non-finite forecasts.

    R-squared is the fraction of variance in the actuals that is explained, and can be negative. It is null
    for a single row. Constant actuals have no variance, so it is 1 for an exact match and 0 otherwise.
    """
    mse = "avg((actual - prediction) * (actual - prediction))"
    r2 = f"""
        CASE WHEN count(*) = 1 THEN NULL
             WHEN max(actual) - min(actual) < {TOLERANCE} THEN IF(sqrt({mse}) < {TOLERANCE}, 1D, 0D)
             ELSE 1 - try_divide({mse}, var_pop(actual)) END"""
    agg_exprs = [
        "count(*) AS n",
        "avg(abs(actual - prediction)) AS mae",
        f"sqrt({mse}) AS rmse",
        f"{r2} AS r2",
    ]
    return (
        forecasts.filter(is_finite_forecast())
        .groupBy(*keys, "model")
        .agg(*map(F.expr, agg_exprs))
    )


def observed_metrics(forecasts: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Compute errors on all targets and on observed targets only, since imputed values are easy to predict."""
    observed_error = "IF(imputed, NULL, actual - prediction)"
    return forecasts.groupBy(*keys, "model").agg(
        F.expr("count(*) AS n_all"),
        F.expr("avg(abs(actual - prediction)) AS mae_all"),
        F.expr(f"count({observed_error}) AS n_observed"),
        F.expr(f"avg(abs({observed_error})) AS mae_observed"),
        F.expr(f"sqrt(avg({observed_error} * {observed_error})) AS rmse_observed"),
    )


def filter_common_timestamps(
    forecasts: DataFrame, keys: Keys = CITY, n_models: Column | int = len(MODELS)
) -> DataFrame:
    """Keep the timestamps forecast by all ``n_models`` models, so they are evaluated on the same targets."""
    with_model_count = forecasts.withColumn(
        "_models", F.count("*").over(Window.partitionBy(*keys, "ts"))
    )
    return with_model_count.filter(F.col("_models") == n_models).drop("_models")


def improvement_over_baseline(
    metrics: DataFrame, keys: Keys = CITY, baseline: str = PERSISTENCE
) -> DataFrame:
    """Add the baseline's errors and the improvement over them, ``mae_gain_pct`` and ``rmse_gain_pct``."""
    baseline_columns = {
        f"baseline_{metric}": F.max(
            F.when(F.col("model") == baseline, F.col(metric))
        ).over(Window.partitionBy(*keys))
        for metric in ("mae", "rmse")
    }
    gain_columns = {
        f"{metric}_gain_pct": percent_improvement(
            F.col(f"baseline_{metric}"), F.col(metric)
        )
        for metric in ("mae", "rmse")
    }
    return metrics.withColumns(baseline_columns).withColumns(gain_columns)


def unpivot_metrics(
    metrics: DataFrame, keys: Keys = CITY, metric_names: Sequence[str] = ("MAE", "RMSE")
) -> DataFrame:
    """Unpivot metrics to long format: ``(keys, model, metric, model_order, value)``."""
    wide = metrics.select(
        *keys, "model", *[F.col(name.lower()).alias(name) for name in metric_names]
    )
    unpivoted = wide.unpivot([*keys, "model"], list(metric_names), "metric", "value")
    return unpivoted.select(
        *keys, "model", "metric", model_order().alias("model_order"), "value"
    )


def pivot_metrics(metrics: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Pivot metrics to one row per key, with columns such as ``lstm_n``, ``lstm_mae`` and ``smm_r2``."""
    agg_exprs = [
        f"max(IF(model = '{model}', {metric}, NULL)) AS {model.lower()}_{metric}"
        for model in MODELS
        for metric in ("n", "mae", "rmse", "r2")
    ]
    return metrics.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def select_best_model(metrics: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Select the best model by MAE and, separately, by RMSE. Ties are broken by the order of :data:`MODELS`."""
    min_error = F.min("value").over(Window.partitionBy(*keys, "metric"))
    candidates = (
        unpivot_metrics(metrics, keys)
        .withColumn("lowest", min_error)
        .filter(f"value <= lowest + {TOLERANCE}")
    )
    tiebreaker = f"struct(coalesce(model_order, {len(MODELS) + 1}), model, value)"
    best_models = candidates.groupBy(*keys, "metric").agg(
        F.expr(f"min({tiebreaker}) AS winner")
    )
    return best_models.select(*keys, "metric", "winner.model", "winner.value")


def comparison_table(
    metrics: DataFrame, keys: Keys = CITY, r2_digits: int = 4
) -> DataFrame:
    """Format the model comparison for display. ``format_string`` is independent of the system locale."""

    def format_or_na(pattern: str, column: str) -> Column:
        return F.when(F.col(column).isNull(), "N/A").otherwise(
            F.format_string(pattern, column)
        )

    return improvement_over_baseline(metrics, keys).select(
        *keys,
        "model",
        model_order().alias("model_order"),
        format_or_na("%.2f", "mae").alias("mae_text"),
        format_or_na("%.2f", "rmse").alias("rmse_text"),
        format_or_na(f"%.{r2_digits}f", "r2").alias("r2_text"),
        F.when(F.col("model") == PERSISTENCE, "-")
        .otherwise(format_or_na("%.2f%%", "mae_gain_pct"))
        .alias("gain_text"),
    )


def compare_to_baseline(
    metrics: DataFrame,
    keys: Keys = CITY,
    model: str = NETWORK_MODEL,
    baseline: str = PERSISTENCE,
) -> DataFrame:
    """Return one model's errors and whether its MAE is below the baseline's (null if there is no baseline)."""
    comparison = improvement_over_baseline(metrics, keys, baseline).filter(
        F.col("model") == model
    )
    beats_baseline = (F.col("mae") < F.col("baseline_mae")).alias(
        f"beats_{baseline.lower()}"
    )
    return comparison.select(*keys, "mae", "rmse", "r2", "mae_gain_pct", beats_baseline)


def leaderboard(metrics: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Return each model's win counts and median MAE gain over persistence, weighting all series equally."""
    comparison = materialize(improvement_over_baseline(metrics, keys))
    series_counts = comparison.groupBy("model").agg(
        F.expr("count(*) AS n_series"),
        F.expr("count_if(mae_gain_pct > 0) AS n_beats_persistence"),
    )
    win_counts = (
        select_best_model(comparison, keys)
        .groupBy("model")
        .agg(
            F.expr("count_if(metric = 'MAE') AS mae_wins"),
            F.expr("count_if(metric = 'RMSE') AS rmse_wins"),
        )
    )
    non_baseline = comparison.filter(F.col("model") != PERSISTENCE)
    medians = exact_quantiles(
        non_baseline, ["model"], "mae_gain_pct", {"median_mae_gain_pct": 0.5}
    )
    return (
        series_counts.join(win_counts, "model", "left")
        .join(medians, "model", "left")
        .fillna(0, ["mae_wins", "rmse_wins"])
    )
