"""Fine-tune saved networks for one exactly reproducible epoch on their current training data.

Each series is processed in time order, in double precision and without dropout. Long series are trained
shard by shard, so no task holds more than one shard of a series, while different series train in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.models.learners import LSTM, ModelSpec
from hazecast.models.passes import Chunks, Samples, compute_validation_losses
from hazecast.models.shards import (
    batch_mean,
    consecutive,
    longest_first,
    pack_shards,
    shard_totals,
    shards_of,
)
from hazecast.models.stepping import Pass, run_passes
from hazecast.models.training import spec_column
from hazecast.operators.dataset import Dataset
from hazecast.session import materialize
from hazecast.settings import CHUNK_SIZE, DEFAULT_TRAINING, TrainingSettings
from hazecast.tasks import flat_map_batches, flat_map_rows


def _fine_tune_shards(rows: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
    """Train each network on one shard. Networks with the same shape are stacked, with bit-identical results."""
    passes_by_spec, results = defaultdict(list), []
    for settings, train, weights, state, *totals in rows:
        spec = ModelSpec(**settings)
        weights = weights.copy()
        state = (
            state.copy() if len(state) else LSTM.optimizer(spec).initial_state(weights)
        )
        run = Pass(
            spec,
            weights,
            state,
            Samples.of_chunks(train, spec.sequence_length, spec.n_inputs),
            repeat(None),
        )
        passes_by_spec[replace(spec, seed=0)].append(run)
        results.append((run, *totals))
    for spec, passes in passes_by_spec.items():
        run_passes(
            LSTM,
            spec,
            [[run] for run in sorted(passes, key=lambda run: -len(run.samples))],
        )
    for row_idx, (run, n_updates, total_loss) in enumerate(results):
        yield row_idx, (
            run.weights,
            run.state,
            n_updates + len(run.losses),
            total_loss + sum(run.losses),
        )


def _validate_shard(
    settings: dict, val: Chunks, *weight_sets: np.ndarray
) -> Iterator[tuple]:
    """Yield the shard's validation batch count and the mean loss for each set of weights."""
    spec = ModelSpec(**settings)
    samples = Samples.of_chunks(val, spec.sequence_length, spec.n_inputs)
    losses = [
        compute_validation_losses(LSTM, spec, weights, samples)
        for weights in weight_sets
    ]
    yield len(losses[0]), *map(np.mean, losses)


def _train_shards_sequentially(
    initial_df: DataFrame, shards_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Train each model on its shards in order, carrying over its weights and optimizer state."""
    state_df = initial_df.selectExpr(
        "*",
        "CAST(array() AS array<double>) AS state",
        "0L AS n_updates",
        "0D AS total_loss",
    )
    is_finished = "n_updates * spec.batch_size >= n_train"
    finished_dfs = []
    shard_stats_df = (
        shards_df.filter("n_train > 0")
        .groupBy("shard")
        .agg(F.count("*"), F.sum("n_train"))
    )
    shard_sizes = {shard: size for shard, *size in shard_stats_df.collect()}
    for shard in range(max(shard_sizes, default=0) + 1):
        input_df = state_df.join(
            shards_df.filter(F.col("shard") == shard).select(*keys, "train"), keys
        )
        updated_df = flat_map_batches(
            longest_first(input_df, keys, *shard_sizes.get(shard, (0, 0))),
            _fine_tune_shards,
            reads=["spec", "train", "weights", "state", "n_updates", "total_loss"],
            keeps=[*keys, "spec", "n_train"],
            adds="weights array<double>, state array<double>, n_updates bigint, total_loss double",
        )
        updated_df = materialize(updated_df)
        finished_dfs.append(updated_df.filter(is_finished))
        state_df = updated_df.filter(f"NOT {is_finished}")
    return reduce(DataFrame.union, finished_dfs).drop("state")


def fine_tune(
    dataset: Dataset,
    networks: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING,
    scaler: DataFrame | None = None,
) -> DataFrame:
    """Fine-tune each network and return its ``weights``, settings, ``n_updates``, ``train_loss`` and validation losses.

    Only the learning rate, batch size and shard size in ``settings`` apply.
    """
    if CHUNK_SIZE % settings.batch_size:
        raise ValueError(
            f"the batch size must divide {CHUNK_SIZE}, so that no batch straddles two shards"
        )
    keys = list(dataset.keys)
    chunks = dataset.chunks("train", "val", scaler=scaler)
    shards_df = materialize(
        pack_shards(chunks, keys, keys, consecutive(settings.shard_size))
    )

    single_epoch_settings = replace(
        settings, dropout=0.0, max_epochs=1, city_batch_sizes={}
    )
    spec = spec_column(single_epoch_settings, keys, dataset.settings.sequence_length)
    network_spec = spec.withField("hidden_size", F.col("hidden_size")).withField(
        "num_layers", F.col("num_layers")
    )
    saved_df = networks.selectExpr(
        *keys, "hidden_size", "num_layers", "CAST(weights AS array<double>) AS weights"
    )
    initial_df = (
        shard_totals(shards_df, keys)
        .join(saved_df, keys)
        .select(*keys, network_spec.alias("spec"), "n_train", "weights")
    )
    tuned_df = _train_shards_sequentially(initial_df, shards_df, keys)

    before_after_df = tuned_df.join(
        saved_df.withColumnRenamed("weights", "saved_weights"), keys
    )
    shard_losses_df = flat_map_rows(
        shards_of(
            before_after_df,
            shards_df.filter("n_val > 0").select(*keys, "shard", "val"),
            keys,
        ),
        _validate_shard,
        reads=["spec", "val", "saved_weights", "weights"],
        keeps=keys,
        adds="n_batches bigint, before double, after double",
    )
    losses_df = shard_losses_df.groupBy(*keys).agg(
        batch_mean("before").alias("val_loss_before"),
        batch_mean("after").alias("val_loss_after"),
    )
    train_loss = "total_loss / n_updates AS train_loss"
    return tuned_df.selectExpr(
        *keys, "spec.*", "n_train", "weights", "n_updates", train_loss
    ).join(losses_df, keys)
