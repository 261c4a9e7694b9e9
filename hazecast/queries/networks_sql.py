"""DuckDB SQL version of the saved-network validation. Scoring and training have no SQL equivalent."""

MODEL_SUMMARY = """
WITH layers AS (SELECT run_id, hidden_size::BIGINT AS h, unnest(range(num_layers)) AS k FROM saved_runs),
expected AS (
    SELECT run_id,
           unnest(['lstm.weight_ih_l' || k, 'lstm.weight_hh_l' || k,
                   'lstm.bias_ih_l' || k, 'lstm.bias_hh_l' || k]) AS tensor_name,
           unnest([[4 * h, IF(k = 0, 5, h)], [4 * h, h], [4 * h], [4 * h]]) AS wanted
    FROM layers
    UNION ALL SELECT run_id, unnest(['fc.weight', 'fc.bias']), unnest([[1, hidden_size], [1]]) FROM saved_runs),
checked AS (
    SELECT run_id, count(weights) AS n_tensors, coalesce(sum(len(weights)), 0)::BIGINT AS n_parameters,
           bool_and(coalesce(shape = wanted AND len(weights) = list_product(wanted)
                             AND len(list_filter(weights, lambda w: isfinite(w))) = len(weights), false)) AS sound
    FROM expected FULL JOIN saved_weights USING (run_id, tensor_name) GROUP BY run_id)
SELECT run_id, city, hidden_size, num_layers, n_tensors, n_parameters, loadable,
       loadable AND row_number() OVER newest_first = 1 AS is_current
FROM (SELECT *, sound AND hidden_size > 0 AND num_layers > 0 AS loadable FROM saved_runs JOIN checked USING (run_id))
WINDOW newest_first AS (PARTITION BY city, loadable ORDER BY saved_at DESC, run_id DESC)
"""
