"""Streaming aggregates over incoming readings. Late data is never dropped, so there is no watermark.

Each job's output table also serves as its state. A micro-batch is pre-aggregated before it is merged
into the table, so a skewed city with most of the rows does not overload a single task.
Batches replayed after a restart are detected by the ``batch_id`` stored with the aggregates,
which is why each job keeps its checkpoint inside its own table's directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.folders import Folder
from hazecast.operators.baselines import DEFAULT_WINDOWS
from hazecast.operators.cleaning import clean_readings
from hazecast.operators.skew import top_n_per_group
from hazecast.session import materialize
from hazecast.settings import (
    CITY,
    DEFAULT_DATASET,
    ERROR_CODE_CEILING,
    PM25,
    DatasetSettings,
)
from hazecast.sources.store import DEFAULT_BUCKETS, Table
from hazecast.streaming.runner import start

_MEANS_SCHEMA = """city string, ts timestamp_ntz, value double, n_readings bigint, n_values bigint,
            last_arrived_at timestamp_ntz, total double, batch_id bigint"""
_READINESS_SCHEMA = """city string, ready boolean, ready_at timestamp_ntz, instants_missing int,
           earliest array<struct<arrived_at: timestamp_ntz, ts: timestamp_ntz>>"""
_BASELINES_SCHEMA = f"""city string, last_ts timestamp_ntz, n_recent int, persistence double,
                 {", ".join(f"ma{window_size} double" for window_size in DEFAULT_WINDOWS)},
                 recent array<struct<ts: timestamp_ntz, total: double, n: bigint>>, batch_id bigint"""
# Columns of the readings table that these jobs require.
INPUT_COLUMNS = ("city", "datetime", "parameter", "value", "arrived_at")
# Internal state columns that the three tables store only for the next merge.
STATE_COLUMNS = ("total", "earliest", "recent", "batch_id")


def city_means_table(
    spark: SparkSession, dest: str, days: int = 1, buckets: int = DEFAULT_BUCKETS
) -> Table:
    """Return the city means table, partitioned by ``days``-day interval and city bucket.

    This layout limits how much a late reading rewrites. ``days`` and ``buckets`` must not change once the
    table has been written.
    """
    partition_exprs = {
        f"span_of_{days}": f"unix_date(date(ts)) DIV {days}",
        f"bucket_of_{buckets}": f"pmod(xxhash64(city), {buckets})",
    }
    return Table(
        Folder(spark, dest) / "city_means",
        _MEANS_SCHEMA,
        list(partition_exprs),
        partition_exprs,
    )


def history_gate_table(
    spark: SparkSession, dest: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    return Table.bucketed(
        Folder(spark, dest) / "history_gate", _READINESS_SCHEMA, "city", buckets
    )


def next_baselines_table(
    spark: SparkSession, dest: str, buckets: int = DEFAULT_BUCKETS
) -> Table:
    return Table.bucketed(
        Folder(spark, dest) / "next_baselines", _BASELINES_SCHEMA, "city", buckets
    )


def _start_merge_stream(
    readings: DataFrame,
    table: Table,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame, int], DataFrame],
    every: str | None,
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(aggregate_batch(batch_df))
        table.update(
            updates_df, lambda existing_df: merge(existing_df, updates_df, batch_id)
        )

    return start(readings, merge_batch, (table.folder / "_progress").path, every)


def keep_city_means(
    readings: DataFrame, table: Table, parameter: str = PM25, every: str | None = None
) -> StreamingQuery:
    """Maintain the mean per city and timestamp in a :func:`city_means_table`, merging only each batch's timestamps."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        sum_exprs = [
            "count(*) AS n_readings",
            "count(value) AS n_values",
            "sum(value) AS total",
        ]
        last_arrival_expr = "max(arrived_at) AS last_arrived_at"
        return (
            clean_readings(batch_df, parameter)
            .groupBy("city", "ts")
            .agg(*map(F.expr, [*sum_exprs, last_arrival_expr]))
        )

    def merge(
        existing_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        def build_sum_expr(column: str) -> str:
            sum_expr = (
                f"coalesce(old.{column} + new.{column}, old.{column}, new.{column})"
            )
            return (
                f"IF(old.batch_id >= {batch_id}, old.{column}, {sum_expr}) AS {column}"
            )

        join_keys = ["city", "ts"]
        last_arrival_expr = (
            "greatest(old.last_arrived_at, new.last_arrived_at) AS last_arrived_at"
        )
        joined_df = updates_df.alias("new").join(
            existing_df.join(updates_df, join_keys, "semi").alias("old"),
            join_keys,
            "left",
        )
        sums_df = joined_df.selectExpr(
            *join_keys,
            *map(build_sum_expr, ("n_readings", "n_values", "total")),
            last_arrival_expr,
        )
        merged_df = sums_df.selectExpr(
            "*", "try_divide(total, n_values) AS value", f"{batch_id}L AS batch_id"
        )
        return existing_df.join(updates_df, join_keys, "anti").unionByName(merged_df)

    return _start_merge_stream(readings, table, aggregate_batch, merge, every)


def keep_history_gate(
    readings: DataFrame,
    table: Table,
    settings: DatasetSettings = DEFAULT_DATASET,
    every: str | None = None,
) -> StreamingQuery:
    """Record in a :func:`history_gate_table` when each city first had enough distinct timestamps.

    The state holds the earliest-arriving timestamps, up to the required count. An evicted timestamp matters
    again only if it reappears with an earlier arrival time, in which case the new row alone restores it.
    Taking a minimum is idempotent, so replayed batches need no special handling.
    """
    min_timestamps = settings.min_instants

    def get_earliest_arrivals(arrivals_df: DataFrame) -> DataFrame:
        first_arrivals_df = arrivals_df.groupBy("city", "ts").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        return top_n_per_group(
            first_arrivals_df, CITY, ["arrived_at", "ts"], min_timestamps, "place"
        ).drop("place")

    def merge(
        existing_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        earliest_df = get_earliest_arrivals(
            existing_df.select("city", F.inline("earliest")).unionByName(updates_df)
        )
        return earliest_df.groupBy("city").agg(
            F.expr(f"count(*) = {min_timestamps} AS ready"),
            F.expr(
                f"IF(count(*) = {min_timestamps}, max(arrived_at), NULL) AS ready_at"
            ),
            F.expr(f"{min_timestamps} - count(*) AS instants_missing"),
            F.expr("sort_array(collect_list(struct(arrived_at, ts))) AS earliest"),
        )

    return _start_merge_stream(
        readings,
        table,
        lambda batch_df: get_earliest_arrivals(
            clean_readings(batch_df, settings.parameter)
        ),
        merge,
        every,
    )


def keep_next_baselines(
    readings: DataFrame, table: Table, parameter: str = PM25, every: str | None = None
) -> StreamingQuery:
    """Maintain each city's persistence and moving-average forecasts in a :func:`next_baselines_table`.

    The state holds sums for the most recent timestamps, up to the longest window size. An evicted
    timestamp can never be among the most recent again.
    """

    def get_latest_sums(sums_df: DataFrame) -> DataFrame:
        totals_df = sums_df.groupBy("city", "ts").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )
        return top_n_per_group(
            totals_df, CITY, [F.desc("ts")], max(DEFAULT_WINDOWS), "age"
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        valid_df = clean_readings(batch_df, parameter).filter(
            F.col("value") > ERROR_CODE_CEILING
        )
        return get_latest_sums(
            valid_df.selectExpr("city", "ts", "value AS total", "1 AS n")
        ).drop("age")

    def merge(
        existing_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        unapplied_df = updates_df.join(
            existing_df.filter(F.col("batch_id") >= batch_id), "city", "anti"
        )
        moving_avg_exprs = [
            f"IF(count(*) >= {window_size}, avg(IF(age < {window_size}, total / n, NULL)), NULL) AS ma{window_size}"
            for window_size in DEFAULT_WINDOWS
        ]
        forecasts_df = (
            get_latest_sums(
                existing_df.select("city", F.inline("recent")).unionByName(unapplied_df)
            )
            .groupBy("city")
            .agg(
                F.expr("max(ts) AS last_ts"),
                F.expr("count(*) AS n_recent"),
                F.expr("max_by(total / n, ts) AS persistence"),
                *map(F.expr, moving_avg_exprs),
                F.expr("sort_array(collect_list(struct(ts, total, n))) AS recent"),
            )
        )
        return forecasts_df.withColumn("batch_id", F.lit(batch_id))

    return _start_merge_stream(readings, table, aggregate_batch, merge, every)
