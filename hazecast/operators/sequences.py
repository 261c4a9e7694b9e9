"""Sliding-window samples for the network: past steps as input and the next value as target.

Fully expanded, samples are 24 times the size of their series, so they are packed into *chunks*: one
row holds the feature rows for up to a thousand consecutive samples, storing each feature row once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.shuffling import shuffled_places
from hazecast.operators.features import FEATURES, assemble_features
from hazecast.operators.skew import skew_aware_join, assign_overlapping_blocks
from hazecast.settings import CHUNK_SIZE, CITY, DEFAULT_DATASET, DEFAULT_TRAINING, Keys


def build_sequence_chunks(
    scaled_series: DataFrame,
    keys: Keys = CITY,
    features: Sequence[str] = FEATURES,
    sequence_length: int = DEFAULT_DATASET.sequence_length,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Pack samples into chunks: ``(keys, split, chunk, step, first_sample, first_ts, n, rows)``.

    Each chunk holds ``n`` samples in ``n + sequence_length`` feature rows. ``first_sample`` and
    ``first_ts`` are the index and target timestamp of its first sample. No sample crosses a split
    boundary.
    """
    feature_rows = assemble_features(scaled_series, features).selectExpr(
        *keys,
        "split",
        "step",
        "ts",
        "features",
        f"split_idx - {sequence_length} AS sample_idx",
    )
    chunk_key = [*keys, "split", "chunk"]
    return (
        assign_overlapping_blocks(
            feature_rows, "sample_idx", chunk_size, sequence_length, "chunk"
        )
        .groupBy(*chunk_key, "step")
        .agg(
            F.expr(f"min(sample_idx) + {sequence_length} AS first_sample"),
            F.expr(f"min(ts) + {sequence_length} * step AS first_ts"),
            F.expr(f"count(*) - {sequence_length} AS n"),
            F.expr(
                "sort_array(collect_list(struct(sample_idx, features))).features AS rows"
            ),
        )
        .filter("n > 0")
    )


def sliding_sequences(chunks: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Explode chunks into one row per sample: ``(keys, ts, split, x, y)``.

    ``x`` is ordered oldest first, and ``ts`` is the target's timestamp.
    """
    sequence_length = "int(size(rows) - n)"
    return chunks.selectExpr("*", "explode(sequence(0, int(n) - 1)) AS i").selectExpr(
        *keys,
        "first_ts + i * step AS ts",
        "split",
        f"slice(rows, i + 1, {sequence_length}) AS x",
        f"rows[i + {sequence_length}][0] AS y",
    )


def select_target_rows(
    series: DataFrame, sequence_length: int = DEFAULT_DATASET.sequence_length
) -> DataFrame:
    """Return the rows of a split series that are the target of a sample, indexed by ``sample_idx``."""
    return series.withColumn("sample_idx", F.col("split_idx") - sequence_length).filter(
        "sample_idx >= 0"
    )


def series_seed(seed: int, keys: Keys = CITY) -> Column:
    """Derive a per-series seed, so that a series' results do not depend on which other series are present."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys).bitwiseAND(2**63 - 1)


def _shuffled_positions(
    index: pa.Array, n: pa.Array, seed: pa.Array, epoch: pa.Array
) -> pa.Array:
    return pa.array(
        shuffled_places(*(column.to_numpy() for column in (index, n, seed, epoch)))
    )


def assign_batches(
    samples: DataFrame,
    keys: Keys = CITY,
    batch_size: int = DEFAULT_TRAINING.batch_size,
    seed: int = DEFAULT_TRAINING.seed,
    epochs: int = 1,
) -> DataFrame:
    """Repeat samples for each ``epoch``, adding their ``batch`` and the split's ``n_batches``.

    Training samples follow the trainer's shuffle order, with each position computed without a sort; other
    samples stay in time order. A partial final batch is kept.
    """
    split_key = [*keys, "split"]
    with_split_size = skew_aware_join(
        samples, samples.groupBy(*split_key).agg(F.count("*").alias("_n")), split_key
    )
    shuffled_position = F.arrow_udf(_shuffled_positions, "bigint")(
        "sample_idx", "_n", series_seed(seed, keys), "epoch"
    )
    with_position = with_split_size.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    ).withColumn(
        "_place",
        F.when(F.col("split") == "train", shuffled_position).otherwise(
            F.col("sample_idx")
        ),
    )
    return with_position.selectExpr(
        *samples.columns,
        "epoch",
        f"(_n - 1) DIV {batch_size} + 1 AS n_batches",
        f"_place DIV {batch_size} AS batch",
    )
