"""Skew-aware joins, running aggregates and exact quantiles.

A standard window or join on a key sends all of that key's rows to one task. The helpers here check
data sizes first, use the standard plan where it is safe, and otherwise split hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from hazecast.session import materialize, parallelism, get_materialized_bytes
from hazecast.settings import Keys

# Session configs: the maximum size (in Parquet bytes) of a broadcast table, and the maximum number
# of rows per key to process in a single task.
BROADCAST_BYTES_CONF = "spark.hazecast.broadcastBytes"
GROUP_ROWS_CONF = "spark.hazecast.groupRows"
_DEFAULT_LIMITS = {BROADCAST_BYTES_CONF: 16 * 1024 * 1024, GROUP_ROWS_CONF: 200_000}

# The broadcast row limit, and a table size too small to hold that many distinct keys.
_MAX_BROADCAST_ROWS = 1_000_000
_SMALL_TABLE_BYTES = 512 * 1024

# Salting the top 1,000 keys leaves every other key with under 0.1% of the rows.
_MAX_SALTED_KEYS = 1_000

# Accuracy of percentile_approx: the relative rank error is at most 1 / _SKETCH_PARTS. Each quantile's
# bracket extends three times that error on either side.
_SKETCH_PARTS = 5_000

SortOrder = Sequence[Column | str]

_max_group_size_cache: WeakKeyDictionary[DataFrame, dict[Keys, int]] = (
    WeakKeyDictionary()
)


def _get_limit(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def _row_hash(df: DataFrame) -> Column:
    """Hash the atomic columns deterministically, so a retried task sends each row to the same partition."""
    return F.xxhash64(
        *[field.name for field in df.schema if isinstance(field.dataType, AtomicType)]
    )


def can_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    The row count is checked as well as the size in bytes, since the table may be highly compressed.
    """
    size_bytes = get_materialized_bytes(materialized_df)
    return size_bytes <= _get_limit(materialized_df, BROADCAST_BYTES_CONF) and (
        size_bytes <= _SMALL_TABLE_BYTES
        or materialized_df.count() <= _MAX_BROADCAST_ROWS
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads the hot keys of ``df`` over several tasks.

    Hot keys are salted in proportion to their row count, and their ``lookup_df`` rows are replicated
    for each salt. Finding them takes an extra scan of ``df``. If rows are large or expensive to
    process, pass ``rows_per_task`` to lower the target number of rows per task.
    """
    keys = list(keys)
    required_salts = F.ceil(
        F.col("count") / (rows_per_task or _get_limit(df, GROUP_ROWS_CONF))
    )
    hot_keys = (
        df.groupBy(*keys)
        .count()
        .filter(required_salts > 1)
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = hot_keys.select(
        *keys,
        F.least(required_salts, F.lit(parallelism(df.sparkSession))).alias("_salts"),
    ).toArrow()
    if not salt_counts.num_rows:
        return df.join(lookup_df, keys, how)

    salt_counts = F.broadcast(df.sparkSession.createDataFrame(salt_counts))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(salt_counts, keys, "left").withColumn(
        "_salt", F.pmod(_row_hash(df), n_salts)
    )
    salted_lookup_df = lookup_df.join(salt_counts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_lookup_df.drop("_salts"), [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` on ``keys`` (inner, left, semi or anti).

    ``lookup_df`` is materialized and broadcast if it is small enough. Otherwise :func:`salted_join` is used.
    """
    lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, rows_per_task)


def _has_large_group(df: DataFrame, keys: Keys) -> bool:
    max_group_sizes = _max_group_size_cache.setdefault(df, {})
    if tuple(keys) not in max_group_sizes:
        max_group_sizes[tuple(keys)] = (
            df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        )
    return max_group_sizes[tuple(keys)] > _get_limit(df, GROUP_ROWS_CONF)


def _with_running_aggregate(
    df: DataFrame,
    keys: Keys,
    order_by: SortOrder,
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``_running``, the aggregate up to and including each row, and ``_total``, the group aggregate."""

    def aggregate_to_current_row(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    group_window = Window.partitionBy(*keys)
    if not _has_large_group(df, keys):
        return df.withColumns(
            {
                "_running": aggregate_to_current_row(*keys),
                "_total": aggregate(value).over(group_window),
            }
        )

    # Range partitioning splits a large group into consecutive, evenly sized partitions. The group-wide
    # window then needs only one summary row per partition to aggregate the preceding partitions.
    range_partitioned = df.repartitionByRange(*keys, *order_by, _row_hash(df))
    partitioned = materialize(
        range_partitioned.withColumn("_piece", F.spark_partition_id())
    )
    # Wrap the keys in a struct to make the join null-safe.
    partitioned = partitioned.withColumn("_key", F.struct(*keys))
    group_window = Window.partitionBy("_key")
    preceding_window = group_window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_aggregates = (
        partitioned.groupBy("_key", "_piece")
        .agg(aggregate(value).alias("_own"))
        .withColumns(
            {
                "_carry": aggregate("_own").over(preceding_window),
                "_total": aggregate("_own").over(group_window),
            }
        )
    )
    running = combine(F.col("_carry"), aggregate_to_current_row("_key", "_piece"))
    return partitioned.join(partition_aggregates, ["_key", "_piece"]).select(
        *df.columns, running.alias("_running"), "_total"
    )


def _running_count(
    df: DataFrame, keys: Keys, order_by: SortOrder, weight: Column
) -> DataFrame:
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        weight,
        F.sum,
        lambda offset, local_sum: F.coalesce(offset, F.lit(0)) + local_sum,
    )


def with_row_number(
    df: DataFrame,
    keys: Keys,
    order_by: SortOrder,
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``, and optionally the group size as ``count_col``."""
    counted = _running_count(df, keys, order_by, F.lit(1))
    total_cols = [F.col("_total").alias(count_col)] if count_col else []
    return counted.select(
        *df.columns, (F.col("_running") - 1).alias(output_col), *total_cols
    )


def with_running_sum(
    df: DataFrame, keys: Keys, order_by: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over the group up to and including each row."""
    return (
        _running_count(df, keys, order_by, value)
        .withColumnRenamed("_running", output_col)
        .drop("_total")
    )


def with_running_min(
    df: DataFrame, keys: Keys, order_by: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum non-null ``value`` over the group up to and including each row."""
    aggregated = _with_running_aggregate(df, keys, order_by, value, F.min, F.least)
    return aggregated.withColumn(output_col, F.col("_running")).drop(
        "_running", "_total"
    )


def top_n_per_group(
    df: DataFrame, keys: Keys, order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a zero-based row number in ``output_col``."""
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, keys, order_by, output_col).filter(
            F.col(output_col) < n
        )
    # Up to that threshold, Spark keeps only n rows per group in each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(output_col, rank).filter(F.col(output_col) <= n)
    return top_rows.withColumn(output_col, F.col(output_col).cast("bigint") - 1)


def _ranked_quantiles(
    df: DataFrame,
    keys: Keys,
    column: str,
    quantiles: Mapping[str, float],
    weight: Column,
    beside: Sequence[Column],
) -> DataFrame:
    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_running") > rank, F.col(column)))

    def interpolate_quantile(p: float) -> Column:
        position = (F.col("_total") - 1) * p
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    ranked = _running_count(df, keys, [column], weight)
    return ranked.groupBy(*keys).agg(
        *beside, *[interpolate_quantile(p).alias(name) for name, p in quantiles.items()]
    )


def _bracketed_quantiles(
    df: DataFrame,
    keys: Keys,
    column: str,
    quantiles: Mapping[str, float],
    beside: Sequence[Column],
) -> DataFrame:
    """Compute quantiles by ranking only the values in a narrow bracket around each approximate quantile.

    Values outside the brackets are only counted. ``_missed`` flags groups where a required rank fell
    outside the brackets.
    """
    bound_probabilities = [
        min(max(p + sign * 3 / _SKETCH_PARTS, 0.0), 1.0)
        for p in quantiles.values()
        for sign in (-1, 1)
    ]
    approx_bounds = F.when(
        F.count("*") >= _SKETCH_PARTS,
        F.percentile_approx(column, bound_probabilities, _SKETCH_PARTS),
    )
    keyed = df.withColumn("_group", F.struct(*keys))
    group_stats = materialize(
        keyed.groupBy("_group").agg(*beside, approx_bounds.alias("_edges"))
    )

    value = F.col(column)
    brackets = [
        (F.col("_edges")[i], F.col("_edges")[i + 1])
        for i in range(0, len(bound_probabilities), 2)
    ]
    is_outside = reduce(and_, [~value.between(low, high) for low, high in brackets])
    gap_index = F.when(
        is_outside, sum((value > high).cast("int") for _, high in brackets)
    ).alias("_stretch")
    binned = (
        skew_aware_join(keyed, group_stats.select("_group", "_edges"), ["_group"])
        .groupBy("_group", gap_index, F.when(is_outside, None).otherwise(value))
        .agg(F.min(value).alias(column), F.count("*").alias("_weight"))
        .select("_group", "_stretch", column, "_weight")
    )
    positions = [f"(_total - 1) * {float(p)!r}D" for p in quantiles.values()]
    rank_conditions = [
        f"_running - _weight - 1 < {position} AND {position} < _running"
        for position in positions
    ]
    missed = F.expr(
        f"bool_or(_stretch IS NOT NULL AND ({' OR '.join(rank_conditions)})) AS _missed"
    )
    group_quantiles = _ranked_quantiles(
        materialize(binned), ["_group"], column, quantiles, F.col("_weight"), [missed]
    )
    return materialize(
        group_stats.join(group_quantiles, "_group").selectExpr(
            "_group.*", "* EXCEPT (_group, _edges)"
        )
    )


def exact_quantiles(
    df: DataFrame,
    keys: Keys,
    column: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with a column for each quantile, using linear interpolation.

    Nulls are ignored, and ``weight`` names an optional frequency column. Unlike ``percentile``, this never
    holds a group's values in memory: it ranks them and selects the two ranks around each quantile. For large
    unweighted groups, only the values near a quantile are shuffled and ranked. ``beside`` lists additional
    aggregate expressions to compute per group.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    if weight is None and _has_large_group(non_null_df, keys):
        bracketed = _bracketed_quantiles(non_null_df, keys, column, quantiles, beside)
        if bracketed.filter("_missed").isEmpty():
            return bracketed.drop("_missed")
    return _ranked_quantiles(
        non_null_df,
        keys,
        column,
        quantiles,
        F.col(weight) if weight else F.lit(1),
        beside,
    )


def assign_overlapping_blocks(
    df: DataFrame, position_col: str, block_size: int, lookback: int, output_col: str
) -> DataFrame:
    """Assign rows to blocks of ``block_size`` consecutive positions, with the block index in ``output_col``.

    The ``lookback`` rows before a block are replicated into it, so a computation over a row and its
    predecessors needs only that block. Rows with negative positions are used only as lookback.
    """
    first_block = F.greatest(F.floor(F.col(position_col) / block_size), F.lit(0))
    last_block = F.floor((F.col(position_col) + lookback) / block_size)
    return df.filter(F.col(position_col) >= -lookback).withColumn(
        output_col, F.explode(F.sequence(first_block, last_block))
    )
