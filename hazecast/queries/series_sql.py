"""DuckDB SQL equivalents of the series queries, kept simple with a full time grid and one window per series."""

_FEATURES = (
    "log_value",
    "month_sin",
    "month_cos",
    "day_of_week_sin",
    "day_of_week_cos",
)
_COVARIATES = ("pm10", "no2", "o3", "temperature", "humidity", "wind_speed")

# `timed` holds all readings with a UTC timestamp (null if invalid); `clean` keeps PM2.5 readings with a valid one.
CLEAN = r"""
WITH parts AS (
    SELECT *, regexp_extract(datetime,
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM readings),
timed AS (
    SELECT city, sensor_id, parameter, arrived_at, CASE WHEN isfinite(value) THEN value END AS value,
           CASE WHEN shift <= 18 * 60 AND part.day >= '0001'
                THEN TRY_CAST(part.day || ' ' || part.clock AS TIMESTAMP)
                     - to_minutes(IF(part.sign = '-', -shift, shift)) END AS ts
    FROM (SELECT *, coalesce(TRY_CAST(part.hours AS INT) * 60 + TRY_CAST(part.minutes AS INT), 0) AS shift FROM parts)),
clean AS (SELECT * FROM timed WHERE parameter = 'pm25' AND ts IS NOT NULL)
"""

INSTANT_MEANS = "SELECT city, ts, avg(value) AS value, count(value) AS n_values FROM clean GROUP BY ALL"


def _filled(keys: str, source: str) -> str:
    """Return SQL that adds ``value`` to ``source`` by interpolating ``known``, using the nearest value at the edges."""
    return f"""
    SELECT * EXCLUDE (i0, v0, i1, v1), coalesce(known, v0 + (v1 - v0) * (idx - i0) / (i1 - i0), v0, v1) AS value
    FROM (SELECT *, last_value(IF(known IS NULL, NULL, idx) IGNORE NULLS) OVER earlier AS i0,
                    last_value(known IGNORE NULLS) OVER earlier AS v0,
                    last_value(IF(known IS NULL, NULL, idx) IGNORE NULLS) OVER later AS i1,
                    last_value(known IGNORE NULLS) OVER later AS v1
          FROM {source}
          WINDOW earlier AS (PARTITION BY {keys} ORDER BY idx), later AS (PARTITION BY {keys} ORDER BY idx DESC))"""


def series_ctes(
    keys: str = "city",
    means: str = INSTANT_MEANS,
    step_hours: str = "IF(median_gap < 7200, 1, 24)",
) -> str:
    """Return a WITH clause that builds the split ``series`` from readings via ``means``, ``axes`` and ``aligned``."""
    return f"""{CLEAN},
means AS ({means}),
axes AS (
    SELECT {keys}, count(*) AS n_instants, min(ts) AS first_ts, max(ts) AS last_ts,
           median(gap) / 1e6 AS median_gap, to_hours({step_hours}) AS step, IF(step = to_hours(1), 'H', 'D') AS freq
    FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY {keys} ORDER BY ts) AS gap FROM means)
    GROUP BY {keys}),
aligned AS (
    SELECT {keys}, ts, freq, n_values, value AS mean, IF(value > -1, value, NULL) AS known,
           row_number() OVER (PARTITION BY {keys} ORDER BY ts) - 1 AS idx, count(*) OVER (PARTITION BY {keys}) AS n_rows
    FROM (SELECT {keys}, freq, unnest(generate_series(first_ts, last_ts, step)) AS ts FROM axes WHERE n_instants >= 240)
    LEFT JOIN means USING ({keys}, ts)),
series AS (
    SELECT *, known IS NULL AS imputed, {split_case_sql("n_rows")} AS split
    FROM ({_filled(keys, "aligned")}) WHERE value IS NOT NULL)
"""


def split_case_sql(length_expr: str) -> str:
    return f"""CASE WHEN idx < floor({length_expr} * 0.7::DOUBLE) THEN 'train'
                    WHEN idx < floor({length_expr} * (0.7::DOUBLE + 0.15::DOUBLE)) THEN 'val' ELSE 'test' END"""


SERIES = series_ctes()

_SCALED = f"""{SERIES},
features AS (
    SELECT city, ts, split, imputed, ln(1 + value) AS log_value,
           sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
           sin(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_sin,
           cos(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_cos
    FROM series),
long AS (UNPIVOT features ON {", ".join(_FEATURES)} INTO NAME feature VALUE x),
scaler AS (
    SELECT city, feature, count(*) AS n, avg(x) AS mean, IF(stddev_pop(x) < 1e-12, 1, stddev_pop(x)) AS scale
    FROM long WHERE split = 'train' GROUP BY ALL),
scaled AS (
    SELECT city, ts, split,
           {", ".join(f"max((x - mean) / scale) FILTER (feature = '{name}') AS {name}" for name in _FEATURES)}
    FROM long JOIN scaler USING (city, feature) GROUP BY ALL),
sequences AS (
    SELECT city, ts, split, list([{", ".join(_FEATURES)}]) OVER past AS x, log_value AS y
    FROM scaled WINDOW past AS (PARTITION BY city, split ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past = 24)
"""

SENSOR_COVERAGE = """
SELECT city, sensor_id, array_to_string(list_sort(list(DISTINCT year)), ', ') AS years, count(*) AS sensor_rows,
       count(*) OVER (PARTITION BY city) AS n_sensors, (sum(count(*)) OVER (PARTITION BY city))::BIGINT AS n_rows
FROM readings GROUP BY city, sensor_id
"""

SENSOR_QUALITY_REPORT = f"""{CLEAN}
SELECT city, sensor_id, count(*) AS n_rows,
       count(*) FILTER (parameter IS DISTINCT FROM 'pm25') AS n_other_parameter,
       count(*) FILTER (parameter = 'pm25' AND ts IS NULL) AS n_bad_time,
       count(*) FILTER (kept AND value IS NULL) AS n_no_value,
       count(*) FILTER (kept AND value <= -1) AS n_error_code,
       count(*) FILTER (kept AND value > -1) AS n_good,
       count(*) FILTER (kept) - count(DISTINCT ts) FILTER (kept) AS n_repeats,
       count(*) FILTER (kept AND arrived_at > ts + INTERVAL 72 HOURS) AS n_late
FROM (SELECT *, parameter = 'pm25' AND ts IS NOT NULL AS kept FROM timed) GROUP BY ALL
"""

CLEAN_READINGS = f"{CLEAN} SELECT city, sensor_id, ts, value FROM clean"

READINGS_PREVIEW = f"""{CLEAN}
SELECT city, sensor_id, ts, value, row_number() OVER (PARTITION BY city ORDER BY ts, sensor_id, value) - 1 AS position
FROM clean QUALIFY position < 5
"""

CITY_INSTANT_MEANS = f"""{CLEAN}
SELECT city, ts, avg(value) AS value, count(*) AS n_readings, count(clean.value) AS n_values,
       count(DISTINCT sensor_id) AS n_sensors
FROM clean GROUP BY ALL
"""

HISTORY_GATE = f"""{SERIES},
sizes AS (
    SELECT city, least(count_if(split = 'train'), count_if(split = 'val'), count_if(split = 'test')) AS smallest
    FROM series GROUP BY city)
SELECT city, coalesce(n_instants, 0) AS n_instants, coalesce(n_instants, 0) >= 240 AS passes_gate,
       CASE WHEN axes.n_instants IS NULL THEN 'no_readings' WHEN axes.n_instants < 240 THEN 'too_short'
            WHEN smallest IS NULL THEN 'no_values' WHEN smallest <= 24 THEN 'no_sequences' ELSE 'ok' END AS status
FROM (SELECT city FROM city_sensors UNION SELECT city FROM readings)
LEFT JOIN axes USING (city) LEFT JOIN sizes USING (city)
"""

DETECT_FREQUENCY = f"{SERIES} SELECT city, n_instants, median_gap AS median_gap_seconds, freq FROM axes"

GRID_ALIGNMENT = f"{SERIES} SELECT city, ts, freq, n_values IS NOT NULL AS has_instant, mean AS value FROM aligned"

REGULAR_SERIES = f"{SERIES} SELECT city, ts, idx, value, imputed FROM series"

SERIES_PROFILE = f"""{SERIES}
SELECT city, n_raw, n_pm25, coalesce(n_instants, 0) AS n_instants, coalesce(n_filled, 0) AS n_filled, first_ts, last_ts
FROM (SELECT city, count(*) AS n_raw, count(*) FILTER (parameter = 'pm25') AS n_pm25 FROM readings GROUP BY city)
LEFT JOIN axes USING (city)
LEFT JOIN (SELECT city, count(*) AS n_filled FROM series GROUP BY city) USING (city)
"""

OFF_GRID_LOSSES = f"""{SERIES}
SELECT *, n_values_lost / nullif(n_values, 0) AS lost_share
FROM (SELECT city, axes.freq, count(*) AS n_instants, count(*) FILTER (idx IS NULL) AS n_off_grid,
             sum(means.n_values)::BIGINT AS n_values, sum(IF(idx IS NULL, means.n_values, 0))::BIGINT AS n_values_lost
      FROM means JOIN axes USING (city) LEFT JOIN aligned USING (city, ts)
      WHERE axes.n_instants >= 240 GROUP BY ALL)
"""

GAP_RUNS = f"""{SERIES},
marked AS (
    SELECT *, count(known) OVER along AS run, lag(known) OVER along AS before, lead(known) OVER along AS after
    FROM series WINDOW along AS (PARTITION BY city ORDER BY idx))
SELECT city, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_steps,
       CASE WHEN min(idx) = 0 THEN 'leading' WHEN max(idx) = max(n_rows) - 1 THEN 'trailing' ELSE 'inner' END AS place,
       max(before) AS value_before, max(after) AS value_after
FROM marked WHERE imputed GROUP BY city, run
"""

_HOURLY_MEANS = """
    SELECT city, date_trunc('hour', clean.ts) AS ts, avg(value) AS value, count(clean.value) AS n_values
    FROM clean GROUP BY 1, 2"""

HOURLY_BUCKET_SERIES = f"""{series_ctes(means=_HOURLY_MEANS, step_hours="1")}
SELECT city, ts, value, imputed, coalesce(n_values, 0) AS n_values FROM series
"""

COVARIATE_SERIES = f"""{SERIES},
measured AS (
    SELECT city, parameter, ts, avg(value) AS known
    FROM timed WHERE value > IF(parameter = 'temperature', -999, -1) GROUP BY ALL),
slots AS (
    SELECT * FROM (SELECT city, ts, idx, value AS pm25, unnest({list(_COVARIATES)}) AS parameter FROM series)
    LEFT JOIN measured USING (city, parameter, ts))
SELECT city, ts, pm25, {", ".join(f"max(value) FILTER (parameter = '{name}') AS {name}" for name in _COVARIATES)},
       count(known)::INT AS n_observed
FROM ({_filled("city, parameter", "slots")}) GROUP BY ALL
"""

SERIES_FEATURES = f"{_SCALED} SELECT * EXCLUDE (split, imputed) FROM features"

CHRONOLOGICAL_SPLIT = f"{SERIES} SELECT city, ts, idx, value, split FROM series"

SPLIT_SUMMARY = f"""{SERIES}
SELECT city, split, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM series GROUP BY ALL
"""

SCALER_FIT = f"{_SCALED} SELECT * FROM scaler"

SCALED_FEATURES = f"{_SCALED} SELECT * FROM scaled"

SLIDING_SEQUENCES = f"{_SCALED} SELECT * FROM sequences"

PREPARE_DATASET = f"""{_SCALED}
SELECT city, split, count(idx) AS n_rows, count(*) FILTER (imputed) AS n_imputed, count(y) AS n_sequences,
       min(sequences.ts) AS first_target_ts, max(sequences.ts) AS last_target_ts, min(y) AS y_min, max(y) AS y_max,
       split = 'test' AND count(y) < 10 AS small_test
FROM (SELECT city, unnest(['train', 'val', 'test']) AS split FROM (SELECT DISTINCT city FROM series))
LEFT JOIN series USING (city, split) LEFT JOIN sequences USING (city, split, ts)
GROUP BY city, split
"""

_EARLY_MEANS = INSTANT_MEANS.replace(
    "FROM clean", "FROM clean WHERE arrived_at < TIMESTAMP '2025-12-25'"
)

INCREMENTAL_SERIES_REFRESH = f"""
SELECT city, count(old.idx) AS n_before, count(new.idx) AS n_after, count(*) FILTER (old.idx IS NULL) AS n_inserted,
       count(*) FILTER (old.imputed != new.imputed OR abs(old.value - new.value) > 1e-6) AS n_updated,
       count(*) FILTER (new.idx IS NULL) AS n_deleted, avg(new.value) AS mean_value
FROM ({series_ctes(means=_EARLY_MEANS)} SELECT * FROM series) AS old
FULL JOIN ({REGULAR_SERIES}) AS new USING (city, ts) GROUP BY city
"""
