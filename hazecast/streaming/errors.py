"""Streaming job that maintains running error metrics per model from scored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.folders import Folder
from hazecast.operators.metrics import is_finite_forecast
from hazecast.session import materialize
from hazecast.sources.store import DEFAULT_BUCKETS, Table
from hazecast.streaming.runner import start

_ERRORS_SCHEMA = """run_id bigint, model string, n bigint, n_skipped bigint, mae double, rmse double,
             mean_residual double, last_ts timestamp_ntz"""


def running_errors_table(
    spark: SparkSession, dest: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    return Table.bucketed(
        Folder(spark, dest) / "running_errors", _ERRORS_SCHEMA, "run_id", buckets
    )


def keep_running_errors(
    forecasts: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain error metrics and bias per run and model in a :func:`running_errors_table`.

    The aggregates live in Spark's state store, one small row per run and model. Each micro-batch emits the
    full current values of the rows that changed, so the upsert is idempotent when a batch is replayed.
    """
    residual = F.when(is_finite_forecast(), F.col("actual") - F.col("prediction"))
    metrics_df = forecasts.groupBy("run_id", "model").agg(
        F.count(residual).alias("n"),
        F.count_if(residual.isNull()).alias("n_skipped"),
        F.avg(F.abs(residual)).alias("mae"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.avg(residual).alias("mean_residual"),
        F.max(F.when(is_finite_forecast(), F.col("ts"))).alias("last_ts"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(materialize(batch_df), ["run_id", "model"])

    return start(metrics_df, upsert_batch, (table.folder / "_progress").path, every)
