"""Feature and lag importance, measured by masking a network's inputs one at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.numbers import finite_or_null
from hazecast.models.lstm import Lstm
from hazecast.models.passes import Samples
from hazecast.models.scoring import scores_to_forecasts, score_chunks
from hazecast.session import materialize
from hazecast.settings import CITY, Keys

# Small enough that a batch and all its masked variants fit in the CPU cache.
_SCORING_BATCH_SIZE = 32


def _score_with_masked_inputs(
    hidden_size: int,
    num_layers: int,
    weights: np.ndarray,
    n_inputs: int,
    length: int,
    rows: np.ndarray,
) -> Iterator[tuple]:
    samples = Samples.of_chunks([rows], length, n_inputs)
    lstm = Lstm(n_inputs, hidden_size, num_layers)
    variants = [("nothing", 0), *[("feature", i + 1) for i in range(n_inputs)]]
    variants += [("lag", length - i) for i in range(length)]
    weights = weights.astype(np.float64)
    outputs = np.hstack(
        [
            lstm.forward_hiding(weights, inputs)
            for inputs, _ in samples.gathered(_SCORING_BATCH_SIZE)
        ]
    )
    for variant, output in zip(variants, outputs, strict=True):
        yield *variant, samples.targets, output


def compute_input_importance(
    chunks: DataFrame, networks: DataFrame, keys: Keys = CITY
) -> DataFrame:
    """Return one row per series and input, comparing ``mae`` on ``n`` samples with that input masked to ``base_mae``.

    ``chunks`` must be scaled with their network's ``scaler``. Masking sets scaled values to 0, the training mean.
    For ``kind`` ``feature``, the feature at the 1-based ``position`` is masked in every time step. For ``kind``
    ``lag``, the whole row ``position`` steps before the target is masked. Errors are in original units, and null if
    not finite. Each chunk is transferred once for all inputs, and its task outputs only partial error sums.
    """
    scored_df = score_chunks(
        chunks,
        networks,
        _score_with_masked_inputs,
        {"kind": "string", "position": "int"},
        keys,
    )
    errors_df = (
        scores_to_forecasts(
            scored_df, materialize(networks.select(*keys, "scaler")), keys
        )
        .groupBy(*keys, "kind", "position")
        .agg(
            F.count("*").alias("n"),
            finite_or_null(F.expr("avg(abs(actual - prediction))")).alias("mae"),
        )
    )
    base_mae = F.max(F.expr("IF(kind = 'nothing', mae, NULL)")).over(
        Window.partitionBy(*keys)
    )
    comparison_df = errors_df.select(
        *keys, "kind", "position", "n", base_mae.alias("base_mae"), "mae"
    )
    return comparison_df.filter("kind != 'nothing'").withColumn(
        "mae_increase", F.col("mae") - F.col("base_mae")
    )
