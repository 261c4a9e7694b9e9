"""Exact quantile boundaries and global row numbers in pure Spark SQL, without a single-partition sort."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hazecast.llm.columns import content_hash, unique_column_name
from hazecast.session import materialize

# Maximum number of range boundaries embedded in a query plan. Beyond this, ranges get larger; results are unchanged.
MAX_RANGES = 1 << 17


@dataclass(frozen=True)
class RangePartitioning:
    """A sort order split into ``count`` ranges, with each row's range index (``number``) and each range's row offset."""

    count: int
    number: Column
    starts: Column

    @property
    def start(self) -> Column:
        """The number of rows that precede the current row's range."""
        return self.starts[self.number]


def _long_array_literal(values: list[int]) -> Column:
    """Build an ``array<bigint>`` column from a single literal, regardless of the list's length."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def compute_range_partitioning(
    df: DataFrame, key: Column, runs: int, weight: Column | None = None
) -> RangePartitioning:
    """Split rows by ``key`` into at most ``runs`` ranges, balanced by row count or a positive integer ``weight``.

    Equal keys stay in the same range, and nulls sort first. Only the key and weight are read and shuffled,
    aggregated per distinct key. Rows are assigned by binary search over the boundaries, which avoids a join.
    """
    key, runs = F.struct(key.alias("value")), min(runs, MAX_RANGES)
    weighted = df.select(
        key.alias("key"), (F.lit(1) if weight is None else weight).alias("weight")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("count", "weight")]
    key_totals = weighted.withColumn("count", F.lit(1)).groupBy("key").agg(*sum_exprs)
    partitioned = materialize(
        key_totals.repartitionByRange("key").withColumn("piece", F.spark_partition_id())
    )
    partition_totals = {
        row.piece: row for row in partitioned.groupBy("piece").agg(*sum_exprs).collect()
    }
    if not partition_totals:
        return RangePartitioning(1, F.lit(0), _long_array_literal([0]))

    def exclusive_prefix_sum(name: str) -> Column:
        offsets = accumulate(
            (
                partition_totals[pid][name] if pid in partition_totals else 0
                for pid in range(max(partition_totals))
            ),
            initial=0,
        )
        local_offset = F.sum(name).over(
            Window.partitionBy("piece").orderBy("key")
        ) - F.col(name)
        return _long_array_literal(list(offsets))[F.col("piece")] + local_offset

    total = sum(row.weight for row in partition_totals.values())
    with_offsets = partitioned.withColumns(
        {
            "before": exclusive_prefix_sum("count"),
            "place": exclusive_prefix_sum("weight").cast("decimal(20)"),
        }
    )
    is_boundary = f"place = 0 or (place - 1) * {runs} div {total} < (place + weight - 1) * {runs} div {total}"
    boundary_df = with_offsets.filter(is_boundary).select("before", "key")
    boundary_rows = sorted(
        boundary_df.select("before", F.to_json(F.struct("*"))).collect()
    )
    boundaries = F.from_json(
        F.lit(f"[{','.join(row_json for _, row_json in boundary_rows)}]"),
        ArrayType(boundary_df.schema),
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step)["key"] <= key, index + step
        ).otherwise(index)

    steps = F.lit(
        [1 << power for power in reversed(range(len(boundary_rows).bit_length()))]
    )
    return RangePartitioning(
        len(boundary_rows),
        F.aggregate(steps, F.lit(0), binary_search_step),
        _long_array_literal([offset for offset, _ in boundary_rows]),
    )


def with_rank(
    df: DataFrame,
    key: Column,
    runs: int,
    output_column: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add a zero-based global row number ordered by ``key``, breaking ties by content hash.

    Full rows are shuffled once, into one partition per range, and each output partition is sorted. ``weight``
    only balances those partitions. ``df`` is scanned twice.
    """
    ranges = compute_range_partitioning(df, key, runs, weight)
    range_column = unique_column_name(df, "_run")
    partitioned = df.withColumn(range_column, ranges.number).repartitionById(
        ranges.count, range_column
    )
    local_rank = F.row_number().over(
        Window.partitionBy(range_column).orderBy(key, content_hash(df))
    )
    return partitioned.withColumn(
        output_column, ranges.starts[F.col(range_column)] + local_rank - 1
    ).drop(range_column)
