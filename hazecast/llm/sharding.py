"""Hilbert-curve sharding with equal row counts, so that a filter on any metadata column can skip files.

Each dimension is quantised by its exact quantiles, the cells are ordered along the curve, and that
order is split into ranges. Everything runs in Spark SQL, and the full documents are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.columns import columns_except, unique_column_name
from hazecast.llm.ranks import compute_range_partitioning, with_rank
from hazecast.session import get_shuffle_partitions

_MAX_ROW_BYTES = 1 << 31


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a cell with coordinates below ``2 ** bits`` (Skilling, 2004)."""
    if not 0 < len(coordinates) * bits < 64:
        raise ValueError("the curve index must have between 1 and 63 bits")
    n_axes = len(coordinates)
    zero = F.lit(0).cast("bigint")
    # One step per index bit, most significant first. Each holds an axis and a bit mask for its coordinate.
    steps = F.array(
        *[
            F.struct(
                F.lit(axis).alias("axis"), F.lit(1 << level).cast("bigint").alias("bit")
            )
            for level in reversed(range(bits))
            for axis in range(n_axes)
        ]
    )

    def is_bit_set(cell: Column, step: Column) -> Column:
        return cell[step["axis"]].bitwiseAND(step["bit"]) != 0

    def invert_or_swap(cell: Column, step: Column) -> Column:
        """Invert the low bits of the first axis, or swap them with those of the step's axis."""
        low_mask = step["bit"] - 1
        diff_bits = cell[0].bitwiseXOR(cell[step["axis"]]).bitwiseAND(low_mask)
        inverted = F.transform(
            cell, lambda x, axis: F.when(axis == 0, x.bitwiseXOR(low_mask)).otherwise(x)
        )
        swapped = F.transform(
            cell,
            lambda x, axis: F.when(
                (axis == 0) | (axis == step["axis"]), x.bitwiseXOR(diff_bits)
            ).otherwise(x),
        )
        return F.when(is_bit_set(cell, step), inverted).otherwise(swapped)

    def decode_gray_code(cell: Column) -> Column:
        return F.aggregate(
            steps,
            zero,
            lambda index, step: index * 2
            + (index % 2).bitwiseXOR(is_bit_set(cell, step).cast("bigint")),
        )

    return F.aggregate(
        steps,
        F.array(*[x.cast("bigint") for x in coordinates]),
        invert_or_swap,
        decode_gray_code,
    )


def file_position() -> Column:
    """Return a hash of the file name and row index that identifies a Parquet row and is stable across reads."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    id_column: str = "doc_id",
    bits: int = 8,
    rows_per_run: int = 50_000,
    row_bytes: Column | str | None = None,
    bytes_per_run: int = 128 << 20,
    position: str | None = None,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Shard row counts differ by at most one, even with ties and duplicate rows; with fewer rows than
    shards, some shards are empty. Dimensions may have any orderable type, and nulls sort first.
    Rows within a cell are ordered by a hash of their id, so a skewed cell is spread across ranges and shards.
    If ids can be duplicated or null, pass a ``position`` column, such as :func:`file_position`, to spread those too.
    Existing columns with the three output names are replaced, rows are never split, and empty input gives empty output.

    Each task sorts one contiguous range of the curve, of up to roughly ``rows_per_run`` rows. If large rows
    cluster together, pass a size estimate as ``row_bytes``: ranges are then also balanced by size, up to roughly
    ``bytes_per_run`` each. The estimate does not affect results; null and negative values are treated as 0.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    row_size = (
        F.lit(0)
        if row_bytes is None
        else F.least(F.greatest(row_bytes, F.lit(0)), F.lit(_MAX_ROW_BYTES))
    )
    total_rows, total_bytes = df.agg(
        F.greatest(F.count("*"), F.lit(1)), F.zeroifnull(F.sum(F.ceil(row_size)))
    ).first()
    weight = (
        F.ceil(row_size) + math.ceil(bytes_per_run / rows_per_run)
        if total_bytes
        else None
    )
    num_tasks = max(
        total_rows / rows_per_run + total_bytes / bytes_per_run,
        get_shuffle_partitions(df.sparkSession),
    )

    def rescale(
        value: Column, numerator: int, denominator: int, offset: int = 0
    ) -> Column:
        return F.call_function(
            "div", value.cast("bigint") * numerator + offset, F.lit(denominator)
        )

    coordinates = [
        rescale(
            compute_range_partitioning(df, F.col(name), 1 << bits).start,
            1 << bits,
            total_rows,
        )
        for name in dimensions
    ]
    index_column = unique_column_name(df, "_curve_index")
    rank_column = unique_column_name(df, "_rank")
    num_ranges = num_shards * math.ceil(num_tasks / num_shards)
    sort_key = F.struct(
        F.col(index_column),
        F.xxhash64(id_column).alias("tie"),
        F.xxhash64(position or F.lit(0)).alias("copy"),
    )
    ranked = with_rank(
        df.withColumn(index_column, hilbert_index(coordinates, bits)),
        sort_key,
        num_ranges,
        rank_column,
        weight,
    )

    shard = rescale(F.col(rank_column), num_shards, total_rows)
    return ranked.select(
        *columns_except(df, ["curve_index", "shard", "slot"]),
        F.col(index_column).alias("curve_index"),
        shard.cast("int").alias("shard"),
        (
            F.col(rank_column)
            - rescale(shard, total_rows, num_shards, offset=num_shards - 1)
        ).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot, and read it back."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(*columns_except(sharded))
    )


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and a ``(low, high)`` struct per dimension for data skipping."""
    bounds = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)
