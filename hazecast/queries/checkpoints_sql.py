"""DuckDB SQL version of the run registry. The other checkpoint queries run inference and have no SQL equivalent."""

from hazecast.queries.networks_sql import MODEL_SUMMARY

CHECKPOINT_REGISTRY = f"""
WITH tensors AS (
    SELECT run_id, list_sum(list_transform(weights, lambda w: IF(isfinite(w), abs(w::DOUBLE), 0))) AS total,
           EXISTS (FROM saved_weights AS other SEMI JOIN saved_runs USING (run_id)
                   WHERE other.run_id != own.run_id AND other.shape IS NOT DISTINCT FROM own.shape
                     AND other.weights IS NOT DISTINCT FROM own.weights) AS is_shared
    FROM saved_weights AS own),
totals AS (
    SELECT run_id, count(*) AS n_tensors, sum(total) AS abs_sum, count_if(is_shared)::BIGINT AS n_shared
    FROM tensors GROUP BY run_id),
scaled AS (
    SELECT run_id FROM saved_scalers
    WHERE feature IN ('log_value', 'month_sin', 'month_cos', 'day_of_week_sin', 'day_of_week_cos')
      AND isfinite(mean) AND isfinite(scale) AND scale > 0
    GROUP BY run_id HAVING count(DISTINCT feature) = 5)
SELECT run_id, city, (row_number() OVER in_order)::INT AS version, saved_at AS service_from,
       lead(saved_at) OVER in_order AS service_until, loadable AND run_id IN (FROM scaled) AS usable,
       coalesce(n_tensors, 0) AS n_tensors, coalesce(abs_sum, 0) AS abs_sum, coalesce(n_shared, 0) AS n_shared
FROM saved_runs JOIN (SELECT run_id, loadable FROM ({MODEL_SUMMARY})) USING (run_id) LEFT JOIN totals USING (run_id)
WINDOW in_order AS (PARTITION BY city ORDER BY saved_at, run_id)
"""
