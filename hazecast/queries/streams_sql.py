"""DuckDB SQL batch queries that compute the final state of each streaming job's table from the full input."""

from hazecast.queries.reports_sql import EARLY_STOPPING
from hazecast.queries.series_sql import CLEAN

STREAM_CITY_MEANS = f"""{CLEAN}
SELECT city, ts, avg(value) AS value, count(*) AS n_readings, count(clean.value) AS n_values,
       max(arrived_at) AS last_arrived_at
FROM clean GROUP BY ALL
"""

STREAM_HISTORY_GATE = f"""{CLEAN}
SELECT city, count(*) >= 240 AS ready, list(arrival ORDER BY arrival)[240] AS ready_at,
       greatest(240 - count(*), 0)::INT AS instants_missing
FROM (SELECT city, ts, min(arrived_at) AS arrival FROM clean GROUP BY ALL) GROUP BY city
"""

STREAM_NEXT_BASELINES = f"""{CLEAN}
SELECT city, last_ts, least(len(means), 30)::INT AS n_recent, means[1] AS persistence,
       IF(len(means) >= 7, list_avg(means[:7]), NULL) AS ma7, IF(len(means) >= 30, list_avg(means[:30]), NULL) AS ma30
FROM (SELECT city, max(ts) AS last_ts, list(mean ORDER BY ts DESC) AS means
      FROM (SELECT city, ts, avg(value) AS mean FROM clean WHERE value > -1 GROUP BY ALL) GROUP BY city)
"""

STREAM_ERROR_METRICS = """
SELECT run_id, model, count(residual) AS n, count(*) - count(residual) AS n_skipped, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse, avg(residual) AS mean_residual,
       max(ts) FILTER (residual IS NOT NULL) AS last_ts
FROM (SELECT *, IF(isfinite(actual) AND isfinite(prediction), actual - prediction, NULL) AS residual
      FROM saved_forecasts)
GROUP BY ALL
"""

STREAM_TRAINING_PROGRESS = f"""
WITH stops AS ({EARLY_STOPPING}),
counted AS (
    SELECT *, IF(isfinite(seconds) AND seconds > 0, seconds, NULL) AS spent
    FROM saved_epochs JOIN stops USING (run_id) LEFT JOIN saved_runs USING (run_id) WHERE epoch <= stop_epoch),
totals AS (
    SELECT run_id, count(*) AS n_epochs, count_if(best_epoch IS NULL OR epoch > best_epoch)::INT AS patience_used,
           coalesce(sum(spent), 0) AS total_seconds
    FROM counted GROUP BY run_id)
SELECT run_id, city, max_epochs, n_epochs, epoch, IF(isfinite(train_loss), train_loss, NULL) AS train_loss,
       IF(isfinite(val_loss), val_loss, NULL) AS val_loss, train_samples / spent AS samples_per_second,
       best_epoch, best_val_loss, patience_used, total_seconds,
       CASE WHEN patience_used = 15 THEN 'stopped_early' WHEN epoch >= max_epochs THEN 'finished'
            ELSE 'running' END AS status
FROM counted JOIN totals USING (run_id) WHERE epoch = stop_epoch
"""
