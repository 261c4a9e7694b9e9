"""DuckDB SQL versions of the baseline queries."""

from hazecast.queries.reports_sql import ERRORS, MODEL_ORDER
from hazecast.queries.series_sql import SERIES, series_ctes, split_case_sql


def _window_means_sql(
    keys: str, source: str, model: str, window_rows: int, causal: bool
) -> str:
    frame = (
        f"{window_rows} PRECEDING AND 1 PRECEDING"
        if causal
        else f"{window_rows - 1} PRECEDING AND CURRENT ROW"
    )
    return f"""
    SELECT {keys}, '{model}' AS model, ts, idx, split, imputed, value AS actual, avg(value) OVER recent AS prediction
    FROM {source} WINDOW recent AS (PARTITION BY {keys} ORDER BY idx ROWS BETWEEN {frame})
    QUALIFY count(*) OVER recent = {window_rows}"""


def _forecasts_cte(keys: str = "city", source: str = "series") -> str:
    """Return a ``forecasts`` CTE of the four baselines on ``source``, to append to an existing WITH clause."""
    return f""",
forecasts AS (SELECT * FROM (
    ({_window_means_sql(keys, f"{source} WHERE split = 'test'", "PERSISTENCE", 1, causal=True)})
    UNION ALL ({_window_means_sql(keys, f"{source} WHERE split != 'val'", "MA7", 7, causal=False)})
    UNION ALL ({_window_means_sql(keys, f"{source} WHERE split != 'val'", "MA30", 30, causal=False)})
    UNION ALL SELECT {keys}, 'SMM', ts, idx, split, imputed, value,
                     avg(value) FILTER (split = 'train') OVER (PARTITION BY {keys}) FROM {source}
    ) WHERE split = 'test' AND prediction IS NOT NULL)
"""


def _baseline_comparison_sql(keys: str, source: str) -> str:
    means_sql = f"SELECT {keys}, ts, avg(value) AS value, 0 AS n_values FROM {source} GROUP BY {keys}, ts"
    return f"""{series_ctes(keys, means_sql)} {_forecasts_cte(keys)}
SELECT {keys}, model, {ERRORS} FROM forecasts GROUP BY {keys}, model
"""


_FORECASTS = SERIES + _forecasts_cte()

BASELINE_FORECASTS = (
    f"{_FORECASTS} SELECT city, model, ts, actual, prediction FROM forecasts"
)

PERSISTENCE_FORECAST = f"{_FORECASTS} SELECT city, ts, actual, prediction FROM forecasts WHERE model = 'PERSISTENCE'"

MOVING_AVERAGE_FORECAST = f"{BASELINE_FORECASTS} WHERE model LIKE 'MA%'"

MEAN_FORECAST = f"{_FORECASTS} SELECT city, ts, actual, prediction FROM forecasts WHERE model = 'SMM'"

CAUSAL_MOVING_AVERAGE_FORECAST = f"""{SERIES}
SELECT city, model, ts, actual, prediction
FROM ({" UNION ALL ".join(f"({_window_means_sql('city', 'series', f'MA{window_rows}', window_rows, causal=True)})" for window_rows in (7, 30))})
WHERE split = 'test'
"""

COMPARE_BASELINES = f"""{_FORECASTS}
SELECT city, model, {MODEL_ORDER} AS model_order, {ERRORS} FROM forecasts GROUP BY city, model
"""

COMPARE_BASELINES_BY_POLLUTANT = _baseline_comparison_sql(
    "city, parameter",
    "timed WHERE ts IS NOT NULL AND parameter IN ('pm25', 'pm10', 'no2', 'o3')",
)

COMPARE_BASELINES_BY_SENSOR = _baseline_comparison_sql("city, sensor_id", "clean")

_DAILY_MEANS = """
    SELECT city, clean.ts::DATE::TIMESTAMP AS ts, avg(value) AS value, 0 AS n_values
    FROM clean WHERE clean.value > -1 GROUP BY 1, 2"""

COMPARE_BASELINES_DAILY = f"""{series_ctes(means=_DAILY_MEANS, step_hours="24")} {_forecasts_cte("city, n_rows")}
SELECT city, model, n_rows AS n_days, {ERRORS} FROM forecasts GROUP BY city, model, n_rows
"""

_SEARCHED = " UNION ALL ".join(
    f"({_window_means_sql('city', 'series', str(window_rows), window_rows, causal=True)})"
    for window_rows in (1, 2, 3, 7, 12, 24, 30)
)

MOVING_AVERAGE_WINDOW_SEARCH = f"""{SERIES},
scores AS (
    SELECT city, model::INT AS window_rows, count(*) FILTER (split = 'val') AS n_val,
           count(*) FILTER (split = 'test') AS n_test,
           avg(abs(actual - prediction)) FILTER (split = 'val') AS val_mae,
           avg(abs(actual - prediction)) FILTER (split = 'test') AS test_mae
    FROM ({_SEARCHED}) WHERE idx >= 30 GROUP BY ALL HAVING n_val > 0)
SELECT * EXCLUDE (lowest),
       window_rows = min(window_rows) FILTER (val_mae <= lowest + 1e-9) OVER (PARTITION BY city) AS chosen
FROM (SELECT *, min(val_mae) OVER (PARTITION BY city) AS lowest FROM scores)
"""

BASELINE_METRICS_OBSERVED_ONLY = f"""{_FORECASTS}
SELECT city, model, count(*) AS n_all, avg(abs(actual - prediction)) AS mae_all,
       count(*) FILTER (NOT imputed) AS n_observed, avg(abs(actual - prediction)) FILTER (NOT imputed) AS mae_observed,
       sqrt(avg((actual - prediction) ** 2) FILTER (NOT imputed)) AS rmse_observed
FROM forecasts GROUP BY ALL
"""

BASELINE_BACKTEST = f"""{SERIES},
folds AS (
    SELECT city, fold, ts, idx, value, imputed, max(ts) OVER (PARTITION BY city, fold) AS last_ts,
           {split_case_sql("(n_rows * fold // 5)")} AS split
    FROM (SELECT *, unnest(range(1, 6))::INT AS fold FROM series) WHERE idx < n_rows * fold // 5)
{_forecasts_cte("city, fold, last_ts", "folds")}
SELECT * EXCLUDE (r2)
FROM (SELECT city, fold, model, last_ts, {ERRORS} FROM forecasts GROUP BY city, fold, model, last_ts)
"""
