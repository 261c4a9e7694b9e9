"""Streaming job that monitors the progress of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazecast.folders import Folder
from hazecast.operators.losses import training_progress
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize
from hazecast.settings import DEFAULT_TRAINING
from hazecast.sources.store import DEFAULT_BUCKETS, Table
from hazecast.sources.tables import SCHEMAS
from hazecast.streaming.runner import start

_EPOCHS_SCHEMA = (
    f"{SCHEMAS['saved_epochs']}, city string, max_epochs int, train_samples bigint"
)
_PROGRESS_SCHEMA = """run_id bigint, city string, max_epochs int, n_epochs bigint, epoch int, train_loss double,
               val_loss double, samples_per_second double, best_epoch int, best_val_loss double, patience_used int,
               total_seconds double, status string"""
_SAVED_MODELS_SCHEMA = """model_id string, city string, spec struct<max_epochs: int>, n_train bigint,
            train_loss array<double>, val_loss array<double>, seconds array<double>"""


def with_run_settings(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the run's ``city``, ``max_epochs`` and ``train_samples`` to each epoch, or nulls if the run is unknown."""
    return skew_aware_join(
        epochs,
        runs.select("run_id", "city", "max_epochs", "train_samples"),
        ["run_id"],
        "left",
    )


def read_epoch_stream(spark: SparkSession, dest: str) -> DataFrame:
    """Stream the epochs saved by a training job that writes to ``dest``. The job need not have started yet.

    Each model checkpoint repeats the earlier epochs, which :func:`keep_training_progress` deduplicates.
    """
    checkpoints_df = spark.readStream.schema(_SAVED_MODELS_SCHEMA).parquet(
        f"{dest}/progress/*"
    )
    epochs_df = checkpoints_df.selectExpr(
        "*", "posexplode(arrays_zip(train_loss, val_loss, seconds)) AS (index, entry)"
    )
    return epochs_df.selectExpr(
        *("xxhash64(model_id) AS run_id", "index + 1 AS epoch", "entry.*"),
        *("city", "spec.max_epochs", "n_train AS train_samples"),
    )


def training_progress_table(
    spark: SparkSession, dest: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    return Table.bucketed(
        Folder(spark, dest) / "training_progress", _PROGRESS_SCHEMA, "run_id", buckets
    )


def keep_training_progress(
    epochs: DataFrame,
    table: Table,
    runs: DataFrame | None = None,
    patience: int = DEFAULT_TRAINING.patience,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each run's latest epoch, losses, throughput and patience used in a :func:`training_progress_table`.

    Run settings come from ``runs`` if given, otherwise from ``epochs``. A late epoch can trigger, shift or undo
    early stopping, so the full epoch history is stored alongside the table and each run in a batch is recomputed
    from it. Both writes are upserts, so replaying a batch is idempotent.
    """
    history_table = Table(
        table.folder / "_epochs", _EPOCHS_SCHEMA, table.partition_by, table.computed
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.dropDuplicates(["run_id", "epoch"])
        updates_df = materialize(
            updates_df if runs is None else with_run_settings(updates_df, runs)
        )
        history_table.upsert(updates_df, ["run_id", "epoch"])
        run_history_df = skew_aware_join(
            history_table.read(updates_df),
            updates_df.select("run_id").distinct(),
            ["run_id"],
            "semi",
        )
        table.upsert(
            materialize(
                training_progress(run_history_df, ["run_id"], ["city"], patience)
            ),
            ["run_id"],
        )

    return start(epochs, merge_batch, (table.folder / "_progress").path, every)
