import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries, sharding
from hazecast.llm.tables import read_table
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    fetch_sql_rows,
    table,
    write_tables,
)


def assert_balanced_hilbert_ranges(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(num_shards)]) <= 1
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    coords = [F.shiftright("id", bits * axis) % (1 << bits) for axis in range(axes)]
    curve = np.array(
        sorted(
            spark.range(1 << axes * bits)
            .select(sharding.hilbert_index(coords, bits), *coords)
            .collect()
        )
    )
    assert curve[:, 0].tolist() == list(range(1 << axes * bits))
    assert (np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def reference_hilbert_curve(bits):
    """Return 2D grid cells in Hilbert order: four copies of the lower-order curve, the first and last reflected."""
    if not bits:
        return [(0, 0)]
    cells = reference_hilbert_curve(bits - 1)
    half = 1 << bits - 1
    middle = [(x + shift, y + half) for shift in (0, half) for x, y in cells]
    return (
        [(y, x) for x, y in cells]
        + middle
        + [(2 * half - 1 - y, half - 1 - x) for x, y in cells]
    )


def test_shard_assignments_match_reference_hilbert_sort(spark):
    df = spark.range(103).selectExpr(
        "id as doc_id", "id * id % 37 as x", "id % 11 div 4 as y", "xxhash64(id) as tie"
    )
    points = df.collect()
    curve = reference_hilbert_curve(3)

    def get_quantile_bucket(value, values):
        starts = {
            values.index(values[-(-bucket * len(values) // 8)]) for bucket in range(8)
        }
        return (
            max(start for start in starts if values[start] <= value) * 8 // len(values)
        )

    def get_curve_index(point):
        return curve.index(
            tuple(
                get_quantile_bucket(
                    point[name], sorted(other[name] for other in points)
                )
                for name in "xy"
            )
        )

    sorted_points = sorted(
        points, key=lambda point: (get_curve_index(point), point.tie)
    )
    shards = [rank * 5 // len(points) for rank in range(len(points))]
    assignments = [
        (shard, rank - shards.index(shard)) for rank, shard in enumerate(shards)
    ]
    expected = [
        (*point, get_curve_index(point), *assignment)
        for point, assignment in zip(sorted_points, assignments)
    ]
    assert_same_rows(sharding.assign_shards(df, ["x", "y"], 5, bits=3), expected)


def test_filter_on_either_skewed_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(4_096).selectExpr(
        "id as doc_id", "exp(id % 64) as x", "date_from_unix_date(id div 64) as y"
    )
    sharded = sharding.assign_shards(df, ["x", "y"], 16, rows_per_run=100)
    plan = get_executed_plan(sharded)
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|SinglePartition|from_json", plan
    )
    stored = sharding.write_shards(sharded, str(tmp_path / "shards"))
    bounds = sharding.compute_shard_bounds(stored, ["x", "y"]).collect()
    assert {row.n_rows for row in bounds} == {256}
    for name in ("x", "y"):
        assert (
            sum(
                row[name].low <= bounds[5][name].low <= row[name].high for row in bounds
            )
            == 4
        )
    for file in (tmp_path / "shards").rglob("*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"].to_numpy()) > 0).all()


def test_large_rows_are_spread_across_partitions_without_changing_assignments(spark):
    df = spark.range(2_000).selectExpr(
        "id as doc_id", "if(id < 1900, 10, 100000) as size"
    )
    edge_case_estimate = F.expr(
        "array(null, -5, double('nan'), double('inf'), 0.5)[doc_id % 5]"
    )

    def collect_sharded_rows(size_options):
        sharded = sharding.assign_shards(
            df, ["size"], 4, rows_per_run=500, **size_options
        )
        return sorted(sharded.withColumn("task", F.spark_partition_id()).collect())

    def max_partition_bytes(rows):
        return np.bincount([row.task for row in rows], [row.size for row in rows]).max()

    by_rows = collect_sharded_rows({})
    by_bytes = collect_sharded_rows({"row_bytes": "size", "bytes_per_run": 1_000_000})
    assert (
        max_partition_bytes(by_rows) > 10_000_000
        and max_partition_bytes(by_bytes) <= 1_000_000
    )
    assert np.bincount([row.task for row in by_bytes]).max() <= 500
    assert (
        np.diff(
            [
                row.task
                for row in sorted(by_bytes, key=lambda row: (row.shard, row.slot))
            ]
        )
        >= 0
    ).all()
    for actual in (
        by_bytes,
        collect_sharded_rows(
            {"row_bytes": edge_case_estimate, "bytes_per_run": 1 << 40}
        ),
    ):
        assert [row[:-1] for row in actual] == [row[:-1] for row in by_rows]


def test_shards_stay_balanced_with_duplicates_nulls_and_column_name_collisions(spark):
    rows = [document(1, "same")] * 50 + [document(None, None, None, None)] * 9
    rows += [document(i, "x" * i) for i in range(20)]
    extra_cols = {
        "shard": F.lit("old"),
        "_rank": F.lit(1),
        "_run": F.lit(2),
        "a.b": F.create_map(F.lit(1), F.lit(2)),
    }
    sharded = sharding.assign_shards(
        table(spark, "documents", rows).withColumns(extra_cols),
        queries.SHARD_DIMENSIONS,
        7,
    )
    actual = sharded.collect()
    assert_balanced_hilbert_ranges(actual, 7)
    assert_same_rows(
        [row[:8] for row in actual], [(*row, 1, 2, {1: 2}) for row in rows]
    )


def test_identical_rows_are_spread_across_partitions_by_file_position(spark, tmp_path):
    folder = write_tables(tmp_path, {"documents": [document(None, "same")] * 800})
    docs = read_table(spark, folder, "documents").withColumn(
        "tie", sharding.file_position()
    )
    sharded = sharding.assign_shards(
        docs, queries.SHARD_DIMENSIONS, 4, rows_per_run=100, position="tie"
    )
    actual = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced_hilbert_ranges(actual, 4)
    assert np.bincount([row.task for row in actual]).tolist() == [100] * 8


@pytest.mark.parametrize("fewer_rows_than_shards", [False, True])
def test_query_round_trips_every_document_through_its_shard(
    spark, medium_folder, tmp_path, fewer_rows_than_shards
):
    edge_case_tables = {"documents": list(map(document, range(99), EDGE_CASE_TEXTS))}
    folder = (
        write_tables(tmp_path, edge_case_tables)
        if fewer_rows_than_shards
        else medium_folder
    )
    rows = queries.hilbert_shards(spark, folder).collect()
    assert_balanced_hilbert_ranges(rows, 24)
    texts = fetch_sql_rows(
        folder, "select doc_id, encode(coalesce(text, '')) from documents"
    )
    assert_same_rows(
        [(*row[:4], row.grown_shard) for row in rows],
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
            for doc_id, text in texts
        ],
    )
