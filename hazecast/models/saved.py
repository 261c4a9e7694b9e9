"""Validate saved runs and select the current run for each city.

*Runs* have ``(run_id, city, saved_at, hidden_size, num_layers, ...)`` and *tensors* have ``(run_id,
tensor_name, shape, weights)``. A *network* is one row with the layer sizes and a flat ``weights`` array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import is_finite
from hazecast.models.lstm import Lstm
from hazecast.operators.features import FEATURES
from hazecast.operators.skew import skew_aware_join, top_n_per_group
from hazecast.session import materialize
from hazecast.settings import CITY, DatasetSettings
from hazecast.tasks import flat_map_rows

_LAYER_TENSOR_PATTERN = r"\Alstm\.((?:weight|bias)_(?:ih|hh))_l(0|[1-9]\d*)\z"
# Tensor order within each layer and within the output head; matches Lstm.tensors.
_TENSOR_KINDS = ("weight_ih", "weight_hh", "bias_ih", "bias_hh", "fc.weight", "fc.bias")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each city's latest run by ``saved_at``, breaking ties by the greatest ``run_id``."""
    return top_n_per_group(
        runs, CITY, [F.desc("saved_at"), F.desc("run_id")], 1, "_age"
    ).drop("_age")


def _with_kind_and_layer(tensors: DataFrame) -> DataFrame:
    name = F.col("tensor_name")
    kind = F.when(name.startswith("fc."), name).otherwise(
        F.regexp_extract(name, _LAYER_TENSOR_PATTERN, 1)
    )
    return tensors.withColumns(
        {
            "kind": kind,
            "layer": F.regexp_extract(name, _LAYER_TENSOR_PATTERN, 2).try_cast(
                "double"
            ),
        }
    )


def _aggregate_tensor_stats(tensors: DataFrame) -> DataFrame:
    """Validate each tensor against the hidden size inferred from its shape, then aggregate by run.

    This reduces the weights to a few statistics per run before any shuffle or join.
    """
    inferred_hidden_size = "CASE kind WHEN 'fc.bias' THEN NULL WHEN 'fc.weight' THEN get(shape, 1) ELSE get(shape, 0) DIV 4 END"
    expected_shape = """
        CASE WHEN kind = 'fc.bias' THEN array(1L)
             WHEN kind = 'fc.weight' THEN array(1L, hidden)
             WHEN kind = 'weight_ih' AND layer = 0 THEN array(4 * hidden, get(shape, 1))
             WHEN kind IN ('weight_ih', 'weight_hh') THEN array(4 * hidden, hidden)
             WHEN kind IN ('bias_ih', 'bias_hh') THEN array(4 * hidden) END"""
    # array_contains returns null instead of false if the array contains a null.
    all_finite = " AND ".join(
        f"NOT array_contains(weights, float('{value}'))"
        for value in ("NaN", "Inf", "-Inf")
    )
    size_matches_shape = (
        "size(weights) = bigint(get(shape, 0)) * coalesce(get(shape, 1), 1)"
    )
    return (
        _with_kind_and_layer(tensors)
        .selectExpr("*", f"{inferred_hidden_size} AS hidden")
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS n_tensors"),
            F.expr("sum(size(weights)) AS n_parameters"),
            F.expr(
                f"count_if(shape = {expected_shape} AND {size_matches_shape} AND {all_finite}) AS n_sound"
            ),
            F.expr("IF(min(hidden) = max(hidden), max(hidden), NULL) AS hidden"),
            F.expr("max(layer) AS top_layer"),
            F.expr(
                "max(IF(kind = 'weight_ih' AND layer = 0, get(shape, 1), NULL)) AS width"
            ),
        )
    )


def _validate_runs(runs: DataFrame, tensors: DataFrame, n_inputs: int) -> DataFrame:
    """Add tensor and parameter counts and a ``loadable`` flag to each run.

    Tensor names are unique per run, so the expected count of valid tensors within its layers implies a full set.
    """
    expected_width = (
        f"coalesce(n_inputs, {n_inputs})" if "n_inputs" in runs.columns else n_inputs
    )
    is_complete = f"""hidden_size > 0 AND hidden = hidden_size AND top_layer < num_layers AND width = {expected_width}
                  AND n_sound = n_tensors AND n_tensors = 4L * num_layers + 2"""
    return runs.join(_aggregate_tensor_stats(tensors), "run_id", "left").selectExpr(
        *runs.columns,
        "coalesce(n_tensors, 0) AS n_tensors",
        "coalesce(n_parameters, 0) AS n_parameters",
        f"coalesce({is_complete}, false) AS loadable",
    )


def model_summary(
    runs: DataFrame, tensors: DataFrame, n_inputs: int = len(FEATURES)
) -> DataFrame:
    """Return each run with its tensor and parameter counts and two flags.

    A run is ``loadable`` if it has exactly the tensors its architecture requires and all weights are finite.
    ``is_current`` marks each city's latest loadable run.
    """
    validated_runs = materialize(_validate_runs(runs, tensors, n_inputs))
    current_runs = get_latest_runs(validated_runs.filter("loadable")).select(
        "run_id", F.lit(True).alias("is_current")
    )
    return validated_runs.join(current_runs, "run_id", "left").fillna(
        {"is_current": False}
    )


def is_compatible_run(
    runs: DataFrame, settings: DatasetSettings, features: Sequence[str] = FEATURES
) -> Column:
    """Return a predicate that rejects runs known to use another pollutant or sequence length, or extra features."""
    is_compatible = F.lit(True)
    for name in ("parameter", "sequence_length"):
        if name in runs.columns:
            is_compatible &= F.col(name) == getattr(settings, name)
    if "scaler" in runs.columns:
        is_compatible &= F.forall(
            F.map_keys("scaler"), lambda name: name.isin(*features)
        )
    return F.coalesce(is_compatible, F.lit(True))


def with_run_status(
    runs: DataFrame, tensors: DataFrame, settings: DatasetSettings
) -> DataFrame:
    """Add ``status`` to runs with a ``scaler``: ``bad_tensors``, ``bad_scaler``, ``other_inputs`` or ``ok``.

    A valid scaler has a finite mean and a finite, positive scale for every feature.
    """
    feature_stats = [F.col("scaler")[name] for name in FEATURES]
    is_valid_scaler = reduce(
        and_,
        [
            is_finite(s["mean"]) & is_finite(s["scale"]) & (s["scale"] > 0)
            for s in feature_stats
        ],
    )
    status = (
        F.when(~F.col("loadable"), "bad_tensors")
        .when(~is_valid_scaler.eqNullSafe(True), "bad_scaler")
        .when(~is_compatible_run(runs, settings), "other_inputs")
        .otherwise("ok")
    )
    return _validate_runs(runs, tensors, len(FEATURES)).select(
        *runs.columns, status.alias("status")
    )


def tensors_to_networks(runs: DataFrame, tensors: DataFrame) -> DataFrame:
    """Add each run's tensors as one flat ``weights`` array. Other runs' tensors are not shuffled."""
    runs = materialize(runs)
    kinds = ", ".join(f"'{kind}'" for kind in _TENSOR_KINDS)
    sort_struct = (
        f"struct(layer IS NULL, layer, array_position(array({kinds}), kind), weights)"
    )
    flat_weights = (
        _with_kind_and_layer(skew_aware_join(tensors, runs, ["run_id"], "semi"))
        .groupBy("run_id")
        .agg(
            F.expr(
                f"flatten(sort_array(collect_list({sort_struct})).weights) AS weights"
            )
        )
    )
    return materialize(runs.join(flat_weights, "run_id"))


def get_current_networks(
    runs: DataFrame, tensors: DataFrame, n_inputs: int = len(FEATURES)
) -> DataFrame:
    """Return the network of each city's current run, validated against the run's settings."""
    current_runs = get_latest_runs(
        _validate_runs(runs, tensors, n_inputs).filter("loadable")
    )
    return tensors_to_networks(current_runs.select(*runs.columns), tensors)


def _iter_named_tensors(
    n_inputs: int, hidden_size: int, num_layers: int, weights: np.ndarray
) -> Iterator[tuple]:
    lstm = Lstm(n_inputs, hidden_size, num_layers)
    for name, tensor in zip(lstm.tensors(), lstm.split(weights)):
        yield name, list(tensor.shape), tensor.ravel().astype(np.float64)


def networks_to_tensors(
    networks: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Split networks into one row per named tensor; the inverse of :func:`tensors_to_networks`."""
    input_cols = ["n_inputs", "hidden_size", "num_layers", "weights"]
    return flat_map_rows(
        networks,
        _iter_named_tensors,
        input_cols,
        passthrough_cols,
        "tensor_name string, shape array<int>, weights array<double>",
    )
