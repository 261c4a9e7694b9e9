"""Distributed connected components, computed without collecting the graph to the driver.

Each task contracts its local edges. Large-star and small-star steps (Kiveris et al., 2014) repeat while there
are too many edges for a single task. Each step is materialized to a table, so it survives executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.batches import gathered
from hazecast.operators.skew import salted_join
from hazecast.session import materialize

EDGE_SCHEMA = "node bigint, other bigint"
EDGES_PER_TASK = 1_000_000


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the ``(left, right)`` index pairs, labeling each index with the smallest index in its set."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        left_roots = labels[left]
        right_roots = labels[right]
        np.minimum.at(
            labels,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the smallest node in its set. ``nodes`` must be sorted ascending."""
    is_leaf = labels != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[labels[is_leaf]]})


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, edges_per_task):
            nodes, endpoints = np.unique(
                [table["node"].to_numpy(), table["other"].to_numpy()],
                return_inverse=True,
            )
            yield build_star_edges(
                nodes, union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            )

    return edges.mapInArrow(contract_partition, EDGE_SCHEMA)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    return salted_join(edges, min_neighbours, ["other"], "left").select(
        "node", F.coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = salted_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(source_node.alias("node"), F.col("least").alias("other"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) as (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf = 1 and links > 1").isEmpty()


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``(node, other)`` edges; root is the component's minimum."""
    oriented_edges = edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = materialize(oriented_edges.distinct())
    while edges.count() > edges_per_task:
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = materialize(_large_star(edges).distinct())
        edges = materialize(
            _contract_edges(_small_star(edges), edges_per_task).distinct()
        )
    return materialize(
        _contract_edges(edges.coalesce(1), edges_per_task)
    ).withColumnRenamed("other", "root")


def with_component_min(
    df: DataFrame, edges: DataFrame, value: Column, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``least``: the minimum ``value`` over all rows whose ``node`` is in the same connected component."""
    with_roots = salted_join(
        materialize(df), find_component_roots(edges, edges_per_task), ["node"], "left"
    )
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    # Materializing both sides lets Spark also split skewed components that are below the salting threshold.
    component_mins = materialize(
        with_roots.groupBy("root").agg(F.min(value).alias("least"))
    )
    return salted_join(with_roots, component_mins, ["root"]).drop("root")
