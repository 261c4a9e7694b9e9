"""Split skewed similarity-search buckets without losing any candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.skew import skew_aware_join


def assign_tiles(
    df: DataFrame, bucket_columns: Sequence[str], block_rows: int
) -> DataFrame:
    """Assign rows to tiles of bounded size so that every pair of rows in a bucket shares a tile.

    Each bucket is split into blocks of about ``block_rows`` rows by hashing ``node``, which is unique per bucket.
    A row is replicated to every tile ``(low, high)`` that pairs its ``block`` with another block or with itself.
    A bucket that fits in one block forms a single tile, with no replication.
    """
    skewed_buckets = (
        df.groupBy(*bucket_columns).count().filter(F.col("count") > block_rows)
    )
    with_block_counts = skew_aware_join(
        df,
        skewed_buckets.select(
            *bucket_columns, F.ceil(F.col("count") / block_rows).alias("blocks")
        ),
        bucket_columns,
        "left",
    )
    num_blocks = F.coalesce(F.col("blocks").cast("int"), F.lit(1))
    replicated = with_block_counts.select(
        *df.columns,
        F.pmod(F.hash("node"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    ).drop("partner")
