"""Loss curves. An *epochs* DataFrame has the columns ``(keys, epoch, train_loss, val_loss, seconds)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import finite_or_null, is_finite
from hazecast.operators.skew import skew_aware_join, with_row_number, with_running_min
from hazecast.session import materialize
from hazecast.settings import CITY, DEFAULT_TRAINING, Keys


def epoch_loss(predictions: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Compute the loss as reported in training (mean of batch means) and the mean loss over all samples.

    ``predictions`` must have ``sample_idx``, ``batch_size``, ``y`` and ``y_hat``. A partial final batch
    has the same weight as a full one.
    """
    batches = predictions.groupBy(
        *keys, "batch_size", F.expr("sample_idx DIV batch_size")
    ).agg(F.expr("count(*) AS n"), F.expr("sum((y - y_hat) * (y - y_hat)) AS squares"))
    return batches.groupBy(*keys, "batch_size").agg(
        F.expr("sum(n) AS n"),
        F.expr("count(*) AS n_batches"),
        F.expr("avg(squares / n) AS loss"),
        F.expr("sum(squares) / sum(n) AS sample_loss"),
    )


def training_history(epochs: DataFrame, keys: Keys = CITY) -> DataFrame:
    """Return each epoch's finite losses, throughput (from ``train_samples``) and best validation loss so far."""
    cleaned = (
        epochs.withColumns(
            {
                name: finite_or_null(name)
                for name in ("train_loss", "val_loss", "seconds")
            }
        )
        .withColumn(
            "samples_per_second",
            F.expr("IF(seconds > 0, train_samples / seconds, NULL)"),
        )
        .drop("train_samples")
    )
    return with_running_min(
        cleaned, keys, ["epoch"], F.col("val_loss"), "best_val_loss"
    )


def early_stopping(
    epochs: DataFrame, keys: Keys = CITY, patience: int = DEFAULT_TRAINING.patience
) -> DataFrame:
    """Replay early stopping: stop after ``patience`` consecutive epochs without a strictly lower validation loss.

    The best epoch so far is the running minimum of (loss, position), so ties go to the earlier epoch.
    A row's distance from it is the number of epochs without improvement, so no row-by-row state is needed.
    """
    numbered = with_row_number(
        epochs.select(*keys, "epoch", "val_loss"), keys, ["epoch"], "position"
    )
    candidate = F.when(is_finite("val_loss"), F.struct("val_loss", "position", "epoch"))
    with_best = with_running_min(numbered, keys, ["epoch"], candidate, "best")
    epoch_struct = "struct(position, epoch, best)"
    stop_points = with_best.groupBy(*keys).agg(
        F.expr(
            f"min(IF(position - coalesce(best.position, -1) >= {patience}, {epoch_struct}, NULL)) AS early"
        ),
        F.expr(f"max({epoch_struct}) AS final"),
    )
    return stop_points.selectExpr("*", "coalesce(early, final) AS stop").selectExpr(
        *keys,
        "stop.best.epoch AS best_epoch",
        "stop.best.val_loss AS best_val_loss",
        "stop.epoch AS stop_epoch",
        "early IS NOT NULL AS stopped_early",
        "final.position - stop.position AS n_ignored",
    )


def training_progress(
    epochs: DataFrame,
    keys: Keys = CITY,
    extra_columns: Keys = (),
    patience: int = DEFAULT_TRAINING.patience,
) -> DataFrame:
    """Summarize each training run: its latest and best epoch, the patience used, and its ``status``.

    ``epochs`` must also have the run's ``max_epochs``, ``train_samples`` and any ``extra_columns`` to pass through.
    Epochs after an early stop are ignored, and missing epochs are not filled in.
    """
    epochs = materialize(epochs)
    epochs_until_stop = skew_aware_join(
        epochs, early_stopping(epochs, keys, patience), keys
    ).filter("epoch <= stop_epoch")
    seconds = F.when(finite_or_null("seconds") > 0, F.col("seconds"))
    throughput = (F.col("train_samples") / seconds).alias("samples_per_second")
    epoch_stats = F.struct(
        "epoch",
        *[finite_or_null(name).alias(name) for name in ("train_loss", "val_loss")],
        throughput,
    )
    runs = epochs_until_stop.groupBy(
        *keys, "best_epoch", "best_val_loss", "stopped_early"
    ).agg(
        *[F.max(name).alias(name) for name in (*extra_columns, "max_epochs")],
        F.count("*").alias("n_epochs"),
        F.max(epoch_stats).alias("latest"),
        F.expr(
            "int(count_if(best_epoch IS NULL OR epoch > best_epoch)) AS patience_used"
        ),
        F.zeroifnull(F.sum(seconds)).alias("total_seconds"),
    )
    status = "CASE WHEN stopped_early THEN 'stopped_early' WHEN latest.epoch >= max_epochs THEN 'finished' END"
    return runs.selectExpr(
        *(
            *keys,
            *extra_columns,
            "max_epochs",
            "n_epochs",
            "latest.*",
            "best_epoch",
            "best_val_loss",
        ),
        *("patience_used", "total_seconds", f"coalesce({status}, 'running') AS status"),
    )
