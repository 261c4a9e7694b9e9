"""Helpers for starting streaming queries and backfilling them from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.folders import Folder, TempFolder
from hazecast.session import new_scratch_path, temporary_scratch, write_parquet
from hazecast.sources.tables import SCHEMAS, read_table


def read_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_path`` using the declared schema of ``table``."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(source_path)
    )


def start(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch`` on each micro-batch.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the query processes all available
    data and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            merge_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def replay(
    spark: SparkSession,
    input_dir: str,
    table: str,
    arrival_column: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
    columns: Sequence[str] = ("*",),
) -> None:
    """Backfill a streaming job from a stored table in order of ``arrival_column``, a timestamp or number.

    A single write splits the table's ``columns`` into batches of roughly equal size. After each batch lands,
    the job resumes from its checkpoint, processes the available data and stops, as it would under a scheduler.
    """
    df = read_table(spark, input_dir, table).select(*columns)
    replay_dir = Folder(spark, new_scratch_path(spark, "replay"))
    is_timestamp = dict(df.dtypes)[arrival_column].startswith("timestamp")
    arrival_key = F.zeroifnull(
        F.unix_date(F.col(arrival_column).cast("date"))
        if is_timestamp
        else F.col(arrival_column)
    )
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        df.select(arrival_key.alias("day")).approxQuantile("day", probabilities, 0.01)
        if probabilities
        else []
    )
    batch_index = sum(
        ((arrival_key > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    staging_dir = TempFolder.inside(replay_dir, "waiting")
    write_parquet(
        df.withColumn("delivery", batch_index),
        staging_dir.path,
        partition_by=["delivery"],
    )
    for i in range(len(boundaries) + 1):
        if staging_dir.has(f"delivery={i}"):
            staging_dir.hand_over(f"delivery={i}", replay_dir / f"inbox/{i}")
            start_job(
                read_stream(spark, (replay_dir / "inbox/*").path, table)
            ).awaitTermination()
