"""DuckDB SQL equivalents of the reporting queries over saved runs."""

ERRORS = """
    count(*) AS n, avg(abs(actual - prediction)) AS mae, sqrt(avg((actual - prediction) ** 2)) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL WHEN max(actual) - min(actual) < 1e-9 THEN IF(rmse < 1e-9, 1, 0)
         ELSE 1 - sum((actual - prediction) ** 2) / (count(*) * var_pop(actual)) END AS r2"""

MODEL_ORDER = "list_position(['LSTM', 'PERSISTENCE', 'MA7', 'MA30', 'SMM'], model)::INT"

_SCORED = f"""
WITH usable AS (
    SELECT *, actual - prediction AS residual, row_number() OVER (PARTITION BY run_id, model ORDER BY ts) - 1 AS step
    FROM saved_forecasts WHERE isfinite(actual) AND isfinite(prediction)),
metrics AS (SELECT run_id, model, {ERRORS} FROM usable GROUP BY run_id, model),
gains AS (
    SELECT own.*, base.mae AS base_mae, 100 * (base.mae - own.mae) / nullif(base.mae, 0) AS mae_gain_pct,
           100 * (base.rmse - own.rmse) / nullif(base.rmse, 0) AS rmse_gain_pct
    FROM metrics AS own LEFT JOIN metrics AS base ON base.run_id = own.run_id AND base.model = 'PERSISTENCE'),
bars AS (
    SELECT run_id, model, unnest(['MAE', 'RMSE']) AS metric, {MODEL_ORDER} AS model_order, unnest([mae, rmse]) AS value
    FROM metrics),
best AS (
    SELECT run_id, metric, model, value
    FROM (SELECT * FROM bars QUALIFY value <= min(value) OVER (PARTITION BY run_id, metric) + 1e-9)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY model_order NULLS LAST, model) = 1),
stats AS (
    SELECT run_id, model, count(*) AS n, avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual,
           min(residual) AS min_residual, max(residual) AS max_residual, median(abs(residual)) AS median_abs_residual
    FROM usable GROUP BY ALL),
overlaid AS (
    SELECT usable.* FROM usable
    JOIN (SELECT run_id, least(min(n), 1000) AS shown FROM metrics GROUP BY run_id) USING (run_id)
    WHERE step < shown),
latest AS (
    SELECT * FROM saved_runs QUALIFY row_number() OVER (PARTITION BY city ORDER BY saved_at DESC, run_id DESC) = 1)
"""

_LINE = "min(actual) OVER (PARTITION BY run_id) AS line_lo, max(actual) OVER (PARTITION BY run_id) AS line_hi"


def _histogram_sql(source: str) -> str:
    return f"""{_SCORED},
ranges AS (
    SELECT run_id, model, IF(min(residual) = max(residual), 0.5, 0) AS pad,
           min(residual) - pad AS lo, max(residual) + pad AS hi
    FROM {source} GROUP BY run_id, model),
hits AS (
    SELECT run_id, model, least(floor((residual - lo) / (hi - lo) * 30) + 1, 30)::INT AS bin, count(*) AS n
    FROM {source} JOIN ranges USING (run_id, model) GROUP BY ALL)
SELECT run_id, model, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_lo, lo + bin * (hi - lo) / 30 AS bin_hi,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM ranges) LEFT JOIN hits USING (run_id, model, bin)
"""


def _boxplot_ctes(source: str) -> str:
    return f"""{_SCORED},
boxes AS (
    SELECT *, quantile_cont(residual, 0.25) OVER box AS q1, quantile_cont(residual, 0.5) OVER box AS q2,
           quantile_cont(residual, 0.75) OVER box AS q3
    FROM {source} WINDOW box AS (PARTITION BY run_id, model)),
boxed AS (
    SELECT *, least(q1, min(residual) FILTER (residual >= q1 - 1.5 * (q3 - q1)) OVER box) AS whisker_lo,
           greatest(q3, max(residual) FILTER (residual <= q3 + 1.5 * (q3 - q1)) OVER box) AS whisker_hi
    FROM boxes WINDOW box AS (PARTITION BY run_id, model))
"""


def _boxplot_sql(source: str) -> str:
    outlier_filter = "FILTER (residual NOT BETWEEN whisker_lo AND whisker_hi)"
    return f"""{_boxplot_ctes(source)}
SELECT run_id, model, count(*) AS n, avg(residual) AS mean_residual, q1, q2, q3, whisker_lo, whisker_hi,
       count(*) {outlier_filter} AS n_outliers, coalesce(list(residual ORDER BY residual) {outlier_filter}, []) AS outliers
FROM boxed GROUP BY ALL
"""


TRAINING_HISTORY = """
SELECT run_id, epoch, city, train_loss, val_loss, seconds,
       IF(seconds > 0, train_samples / seconds, NULL) AS samples_per_second,
       min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS best_val_loss
FROM (SELECT run_id, epoch, IF(isfinite(train_loss), train_loss, NULL) AS train_loss,
             IF(isfinite(val_loss), val_loss, NULL) AS val_loss, IF(isfinite(seconds), seconds, NULL) AS seconds
      FROM saved_epochs)
LEFT JOIN saved_runs USING (run_id)
"""

EARLY_STOPPING = """
WITH marked AS (
    SELECT *, coalesce(isfinite(val_loss) AND val_loss < coalesce(min(val_loss) FILTER (isfinite(val_loss)) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'), false) AS improves
    FROM saved_epochs),
stops AS (
    SELECT run_id, coalesce(min(epoch) FILTER (stale = 15), max(epoch)) AS stop_epoch,
           bool_or(stale = 15) AS stopped_early
    FROM (SELECT *, count_if(NOT improves) OVER (PARTITION BY run_id ORDER BY epoch ROWS 14 PRECEDING) AS stale
          FROM marked)
    GROUP BY run_id)
SELECT run_id, max(epoch) FILTER (improves AND epoch <= stop_epoch) AS best_epoch,
       min(val_loss) FILTER (improves AND epoch <= stop_epoch) AS best_val_loss,
       stop_epoch, stopped_early, count(*) FILTER (epoch > stop_epoch) AS n_ignored
FROM marked JOIN stops USING (run_id) GROUP BY ALL
"""

ERROR_METRICS = f"{_SCORED} SELECT * FROM metrics"

IMPROVEMENT_OVER_PERSISTENCE = f"""{_SCORED}
SELECT run_id, model, mae_gain_pct, rmse_gain_pct FROM gains WHERE model != 'PERSISTENCE'
"""

BEST_MODEL = f"{_SCORED} SELECT * FROM best"

COMPARISON_TABLE = f"""{_SCORED}
SELECT run_id, model, {MODEL_ORDER} AS model_order, printf('%.2f', mae) AS mae_text, printf('%.2f', rmse) AS rmse_text,
       coalesce(printf('%.4f', r2), 'N/A') AS r2_text,
       IF(model = 'PERSISTENCE', '-', coalesce(printf('%.2f%%', mae_gain_pct), 'N/A')) AS gain_text
FROM gains
"""

METRIC_BARS = f"{_SCORED} SELECT * FROM bars"

MODEL_VERDICT = f"""{_SCORED}
SELECT run_id, city, mae, rmse, r2, mae_gain_pct, mae < base_mae AS beats_persistence
FROM gains LEFT JOIN saved_runs USING (run_id) WHERE model = 'LSTM'
"""

RUN_SUMMARY = f"""{_SCORED}
SELECT run_id, mae, rmse, r2, mae_gain_pct, mae < base_mae AS beats_persistence,
       (SELECT model FROM best WHERE best.run_id = gains.run_id AND metric = 'MAE') AS best_mae_model,
       (SELECT model FROM best WHERE best.run_id = gains.run_id AND metric = 'RMSE') AS best_rmse_model,
       stats.* EXCLUDE (run_id, model)
FROM gains JOIN stats USING (run_id, model) WHERE model = 'LSTM'
"""

MODEL_LEADERBOARD = f"""{_SCORED},
wins AS (
    SELECT run_id, model, bool_or(metric = 'MAE') AS by_mae, bool_or(metric = 'RMSE') AS by_rmse
    FROM best GROUP BY ALL)
SELECT model, count(*) AS n_cities, count(*) FILTER (by_mae) AS mae_wins, count(*) FILTER (by_rmse) AS rmse_wins,
       count(*) FILTER (mae_gain_pct > 0) AS n_beats_persistence,
       median(mae_gain_pct) FILTER (model != 'PERSISTENCE') AS median_mae_gain_pct
FROM gains JOIN latest USING (run_id) LEFT JOIN wins USING (run_id, model) GROUP BY model
"""

LSTM_PREDICTION_HEAD = f"""{_SCORED}
SELECT run_id, step, ts, actual, prediction, {_LINE} FROM usable WHERE model = 'LSTM' AND step < 1000
"""

PREDICTION_OVERLAY = f"{_SCORED} SELECT run_id, model, step, ts, actual, prediction, {_LINE} FROM overlaid"

PREDICTION_OVERLAY_BY_TIME = f"""{_SCORED},
shared AS (
    SELECT * EXCLUDE (step) FROM usable
    QUALIFY count(*) OVER (PARTITION BY run_id, ts) = count(DISTINCT model) OVER (PARTITION BY run_id))
SELECT run_id, model, step, ts, actual, prediction, {_LINE}
FROM (SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY ts) - 1 AS step FROM shared)
"""

RESIDUAL_SERIES = (
    f"{_SCORED} SELECT run_id, model, ts, step, prediction, residual FROM usable"
)

RESIDUAL_STATS = f"{_SCORED} SELECT * FROM stats"

RESIDUAL_HISTOGRAM = _histogram_sql("usable")

OVERLAY_RESIDUAL_HISTOGRAM = _histogram_sql("overlaid")

RESIDUAL_BOXPLOT = _boxplot_sql("usable")

OVERLAY_RESIDUAL_BOXPLOT = _boxplot_sql("overlaid")

RESIDUAL_OUTLIERS = f"""{_boxplot_ctes("usable")}
SELECT run_id, model, ts, residual FROM boxed WHERE residual NOT BETWEEN whisker_lo AND whisker_hi
"""

_REPORTS = {
    "training_history": TRAINING_HISTORY,
    "lstm_prediction_head": LSTM_PREDICTION_HEAD,
    "comparison_table": COMPARISON_TABLE,
    "metric_bars": METRIC_BARS,
    "prediction_overlay": PREDICTION_OVERLAY,
    "residual_series": RESIDUAL_SERIES,
    "residual_histogram": RESIDUAL_HISTOGRAM,
    "residual_boxplot": RESIDUAL_BOXPLOT,
    "improvement_over_persistence": IMPROVEMENT_OVER_PERSISTENCE,
}
_REPORT_ROWS = [
    f"SELECT '{name}' AS report, run_id, 1 AS one FROM ({sql})"
    for name, sql in _REPORTS.items()
]

REPORT_EXPORT = f"""{_SCORED},
written AS ({" UNION ALL ".join(_REPORT_ROWS)})
SELECT city, report, run_id, count(one) AS n_rows
FROM (SELECT city, run_id, unnest({list(_REPORTS)}) AS report FROM latest) LEFT JOIN written USING (report, run_id)
GROUP BY ALL
"""

CHECKPOINT_SAVE = f"""{_SCORED},
first_save AS (
    SELECT city, first(run_id ORDER BY saved_at DESC, run_id DESC) AS held
    FROM saved_runs WHERE saved_at < TIMESTAMP '2025-01-01' GROUP BY city)
SELECT city, run_id, saved_at, nullif(held, run_id) AS replaced_run_id,
       (SELECT count(*) FROM saved_weights WHERE run_id = latest.run_id) AS n_tensors,
       (SELECT coalesce(sum(len(weights)), 0)::BIGINT FROM saved_weights WHERE run_id = latest.run_id) AS n_parameters,
       (SELECT count(*) FROM saved_epochs WHERE run_id = latest.run_id) AS n_epochs,
       (SELECT count(*) FROM saved_forecasts WHERE run_id = latest.run_id) AS n_forecasts,
       (SELECT count(*) FROM metrics WHERE run_id = latest.run_id) AS n_models
FROM latest LEFT JOIN first_save USING (city)
"""

CHECKPOINT_LOOKUP = f"""{_SCORED},
entries AS (
    SELECT city, model, unnest(['MAE', 'RMSE', 'R2']) AS metric, run_id, unnest([mae, rmse, r2]) AS value
    FROM metrics JOIN latest USING (run_id))
SELECT city, requested, model, metric, run_id, value
FROM (SELECT DISTINCT city, unnest(['LSTM', 'RMSE', 'MAPE']) AS requested FROM city_sensors) JOIN entries USING (city)
WHERE requested IN (model, metric)
"""
