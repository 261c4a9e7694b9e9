"""Distributed batch inference, in double precision and without dropout.

Chunks of a thousand samples are partitioned evenly, so a long series is scored by many tasks. Weights are never
shuffled per chunk: small sets of networks are broadcast, and large sets are replicated once per group of chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.models.lstm import Lstm
from hazecast.models.passes import Samples, predict
from hazecast.operators.dataset import Dataset
from hazecast.operators.features import (
    FEATURES,
    to_original_units,
    apply_scaler,
    assemble_features,
    series_features,
)
from hazecast.operators.metrics import NETWORK_MODEL
from hazecast.operators.skew import skew_aware_join, can_broadcast
from hazecast.session import materialize, parallelism, get_shuffle_partitions
from hazecast.settings import CITY, Keys
from hazecast.tasks import flat_map_rows, iter_row_dicts

_CHUNKS_PER_GROUP = 64
_NETWORK_COLUMNS = ("hidden_size", "num_layers", "weights")
_CHUNK_COLUMNS = ("n_inputs", "length", "rows")
_SCORES_SCHEMA = "y array<double>, y_hat array<double>"

# Takes the column values of a network and a chunk; yields rows ending with the chunk's targets and predictions.
Scorer = Callable[..., Iterator[tuple]]


def _score_chunk(
    hidden_size: int,
    num_layers: int,
    weights: np.ndarray,
    n_inputs: int,
    length: int,
    rows: np.ndarray,
) -> Iterator[tuple]:
    samples = Samples.of_chunks([rows], length, n_inputs)
    yield samples.targets, predict(
        Lstm(n_inputs, hidden_size, num_layers), weights.astype(np.float64), samples
    )


def _score_in_groups(
    chunks: DataFrame,
    networks: DataFrame,
    on: list[str],
    passthrough_cols: Sequence[str],
    scorer: Scorer,
    scorer_ddl: str,
) -> DataFrame:
    """Score each network's chunks in salted groups of bounded size, replicating its weights once per group."""
    chunks = materialize(chunks)
    group_counts = chunks.groupBy(*on).agg(
        F.ceil(F.count("*") / _CHUNKS_PER_GROUP).alias("n_groups")
    )
    salted = skew_aware_join(chunks, group_counts, on).withColumn(
        "group", F.pmod("draw", "n_groups")
    )
    replicated = networks.join(group_counts, on).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))
    )
    schema = StructType(
        [
            *salted.join(replicated, on).select(*passthrough_cols).schema,
            *StructType.fromDDL(scorer_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def score_group(chunk_table: pa.Table, model_table: pa.Table) -> pa.Table:
        rows = [
            chunk
            | model
            | dict(zip(arrow_schema.names[len(passthrough_cols) :], scores))
            for model in iter_row_dicts(model_table)
            for chunk in iter_row_dicts(chunk_table)
            for scores in scorer(
                *map(model.get, _NETWORK_COLUMNS), *map(chunk.get, _CHUNK_COLUMNS)
            )
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    return (
        salted.groupBy(*on, "group")
        .cogroup(replicated.groupBy(*on, "group"))
        .applyInArrow(score_group, schema.toNullable())
    )


def lstm_predict(
    chunks: DataFrame,
    networks: DataFrame,
    keys: Keys = CITY,
    keeps: Sequence[str] = (),
    on: Keys | None = None,
) -> DataFrame:
    """Score every sample, returning ``(keys, ts, split, sample_idx, y, y_hat)`` and the networks' ``keeps`` columns.

    Samples are joined to networks by ``on``, which defaults to ``keys``. Unmatched samples are dropped.
    """
    return score_chunks(chunks, networks, _score_chunk, {}, keys, keeps, on)


def score_chunks(
    chunks: DataFrame,
    networks: DataFrame,
    scorer: Scorer,
    label_types: Mapping[str, str],
    keys: Keys = CITY,
    keeps: Sequence[str] = (),
    on: Keys | None = None,
) -> DataFrame:
    """Like :func:`lstm_predict`, but with a custom ``scorer`` that may yield several results per chunk.

    ``label_types`` maps the columns that distinguish those results to their SQL types.
    """
    scorer_ddl = ", ".join([*map(" ".join, label_types.items()), _SCORES_SCHEMA])
    spark = chunks.sparkSession
    on = list(on or keys)
    networks = materialize(networks)
    metadata_cols = [
        *dict.fromkeys([*keys, *on]),
        "split",
        "first_sample",
        "first_ts",
        "step",
    ]
    inputs = chunks.selectExpr(
        *metadata_cols,
        "size(rows[0]) AS n_inputs",
        "size(rows) - n AS length",
        "flatten(rows) AS rows",
    )
    inputs = inputs.withColumn("draw", F.xxhash64(*keys, "first_ts"))
    models = networks.select(*on, *keeps, *_NETWORK_COLUMNS)
    if can_broadcast(networks):
        joined = inputs.repartition(
            parallelism(spark, get_shuffle_partitions(spark)), "draw"
        ).join(F.broadcast(models), on)
        scored = flat_map_rows(
            joined,
            scorer,
            [*_NETWORK_COLUMNS, *_CHUNK_COLUMNS],
            [*metadata_cols, *keeps],
            scorer_ddl,
        )
    else:
        scored = _score_in_groups(
            inputs, models, on, [*metadata_cols, *keeps], scorer, scorer_ddl
        )
    return scored.selectExpr("*", "posexplode(y_hat) AS (i, output)").selectExpr(
        *keys,
        "first_ts + i * step AS ts",
        "split",
        "first_sample + i AS sample_idx",
        *keeps,
        *label_types,
        "y[i] AS y",
        "output AS y_hat",
    )


def scores_to_forecasts(
    scored: DataFrame, scaler: DataFrame, keys: Keys = CITY
) -> DataFrame:
    """Convert scored samples to ``LSTM`` forecasts, with actuals and predictions in original units."""
    denormalized = to_original_units(
        scored, scaler, keys, actual="y", prediction="y_hat"
    )
    return denormalized.drop("split", "sample_idx", "y", "y_hat").withColumn(
        "model", F.lit(NETWORK_MODEL)
    )


def network_forecasts(
    dataset: Dataset,
    networks: DataFrame,
    keeps: Sequence[str] = (),
    scaler: DataFrame | None = None,
) -> DataFrame:
    """Forecast each series' test split. Pass the ``scaler`` the networks were trained with, if one was saved."""
    scaler = dataset.scaler if scaler is None else scaler
    scored = lstm_predict(
        dataset.chunks("test", scaler=scaler), networks, dataset.keys, keeps
    )
    return scores_to_forecasts(scored, scaler, dataset.keys)


def _forecast_recursively(
    hidden_size: int,
    num_layers: int,
    weights: np.ndarray,
    length: int,
    rows: np.ndarray,
) -> Iterator[tuple]:
    lstm = Lstm(len(FEATURES), hidden_size, num_layers)
    weights = weights.astype(np.float64)
    rows = rows.reshape(-1, len(FEATURES)).copy()
    for target_idx in range(length, len(rows)):
        rows[target_idx, 0] = lstm.forward(
            weights, rows[None, target_idx - length : target_idx]
        )[0][0]
    yield (rows[length:, 0].copy(),)


def forecast_ahead(
    dataset: Dataset,
    networks: DataFrame,
    steps: int = 1,
    keeps: Sequence[str] = (),
    scaler: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`forecast_series` on a dataset, using the dataset's scaler by default."""
    if dataset.covariates:
        raise ValueError("covariates are not known for future times")
    scaler = dataset.scaler if scaler is None else scaler
    length = dataset.settings.sequence_length
    return forecast_series(
        dataset.series, networks, scaler, length, keeps, steps, dataset.keys
    )


def forecast_series(
    series: DataFrame,
    networks: DataFrame,
    scaler: DataFrame,
    length: int,
    keeps: Sequence[str] = (),
    steps: int = 1,
    keys: Keys = CITY,
) -> DataFrame:
    """Forecast ``steps`` beyond each series' end, returning ``(keys, horizon, ts, last_value, prediction)``.

    Future rows are appended in Spark, and their calendar features are scaled as usual. The task only
    fills in their target values, predicting each recursively from the preceding ``length`` rows.
    """
    tail = series.where(f"n_rows >= {length} AND idx >= n_rows - {length}")
    extended = tail.selectExpr(
        "*", f"explode(sequence(0, IF(idx = n_rows - 1, {steps}, 0))) AS ahead"
    ).selectExpr(*keys, "step", "value", "ts + ahead * step AS ts")
    inputs = (
        assemble_features(apply_scaler(series_features(extended), scaler, keys))
        .groupBy(*keys, "step")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(ts, features))).features) AS rows"
            ),
            F.expr(f"max(ts) - {steps} * step AS last_ts"),
            F.expr("max_by(value, ts) AS last_value"),
        )
    )
    joined = inputs.join(networks, list(keys)).withColumn("length", F.lit(length))
    forecasts = flat_map_rows(
        joined.repartition(parallelism(joined.sparkSession), *keys),
        _forecast_recursively,
        [*_NETWORK_COLUMNS, "length", "rows"],
        [*keys, "step", "last_ts", "last_value", *keeps],
        "outputs array<double>",
    )
    outputs = forecasts.selectExpr(
        "* EXCEPT (outputs)", "posexplode(outputs) AS (i, output)"
    )
    return to_original_units(outputs, scaler, keys, prediction="output").selectExpr(
        *keys,
        "i + 1 AS horizon",
        "last_ts + (i + 1) * step AS ts",
        *keeps,
        "last_value",
        "prediction",
    )
