"""Merkle manifest of a dataset, stored as a content-addressed DAG, with row-level inclusion proofs.

Each source has a Merkle tree over its rows, and those trees' roots are the leaves of a top-level tree. Each
internal node is stored as a record mapping its digest to its children. Proofs are computed on demand: requests
traverse down from the root, pick a child by each base-``fan_out`` digit of their rank, and collect the siblings
at every level. Reversing that path gives the leaf-to-root proof.

Requests with a common rank prefix are traversed as a single row. The root is therefore read once rather than
once per leaf, no join has a hot key, and a source holding most of the rows does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.ranks import with_rank
from hazecast.operators.skew import skew_aware_join, with_row_number, salted_join
from hazecast.session import (
    materialize,
    new_scratch_path,
    get_shuffle_partitions,
    write_parquet,
)

FAN_OUT = 3

# Identical subtrees are deduplicated only within a region of this many nodes, which bounds the requests per record.
_REGION_NODES = 1 << 16
_LEAVES_PER_RUN = 500_000
# Materialize the traversal every this many levels to keep query plans small and recovery from executor loss cheap.
_LEVELS_AT_ONCE = 4
_DIGEST_BYTES = 32
_SEGMENTS = "array<struct<before: array<binary>, after: array<binary>>>"
_RECORDS = (
    "region bigint, digest binary, children array<binary>, tier string, level int"
)


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. No manifest is needed, so anyone can verify a published root."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return F.sha2(F.concat_ws("", siblings["before"], node, siblings["after"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's siblings, ordered leaf to root and left to right within each level."""
    levels = F.transform(
        proof, lambda siblings: F.concat_ws("", siblings["before"], siblings["after"])
    )
    return F.sha2(F.concat_ws("", levels), 256)


def _to_hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _tree_height(size: str, fan_out: int) -> Column:
    """Return the height of a tree with ``size`` leaves, using integer arithmetic only."""
    cases = [
        f"WHEN {size} <= {fan_out**level}L THEN {level}"
        for level in range(63)
        if fan_out**level < 2**63
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def _build_levels(leaves: DataFrame, height: int, fan_out: int) -> list[DataFrame]:
    """Build a forest's levels bottom-up from ``(tree, height, index, digest)`` leaves, adding ``children``."""
    levels = [
        leaves.selectExpr(
            "tree",
            "height",
            "index",
            "digest",
            "0 AS level",
            "NULL::array<binary> AS children",
        )
    ]
    for level in range(1, height + 1):
        grouped = (
            levels[-1]
            .filter(f"height >= {level}")
            .groupBy("tree", "height", F.expr(f"index DIV {fan_out} AS index"))
        )
        parents = grouped.agg(
            F.expr("sort_array(collect_list(struct(index, digest))).digest AS children")
        )
        digest = F.unhex(F.sha2(F.concat_ws("", F.transform("children", _to_hex)), 256))
        parents = parents.withColumns({"digest": digest, "level": F.lit(level)})
        levels.append(materialize(parents.select(*levels[0].columns)))
    return levels


def _select_roots(levels: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, levels)
        .filter("level = height")
        .select("tree", "digest")
    )


def _records(levels: Sequence[DataFrame], tier: str) -> DataFrame:
    internal_nodes = reduce(DataFrame.union, levels).filter("level > 0")
    return internal_nodes.selectExpr(
        f"index DIV {_REGION_NODES} AS region",
        "digest",
        "children",
        f"'{tier}' AS tier",
        "level",
    )


@dataclass(frozen=True)
class Manifest:
    """The tables of a stored manifest. ``root`` is null for an empty dataset.

    - ``leaves``: each row's id, ``leaf`` digest, source ``tree`` and ``index`` within that tree.
    - ``sources``: each ``source`` with its ``tree`` number, ``size``, ``height`` and ``subroot``.
    - ``records``: the ``children`` of each internal node's ``digest``, partitioned by ``tier`` and ``level``.
    """

    root: str | None
    fields: Sequence[str]
    fan_out: int
    row_levels: int
    source_levels: int
    leaves: DataFrame
    sources: DataFrame
    records: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, dest: str) -> Manifest:
        """Load the manifest that :func:`build_manifest` wrote to ``dest``."""
        tables = [
            spark.read.parquet(f"{dest}/{name}") for name in ("leaves", "sources")
        ]
        records = spark.read.schema(_RECORDS).parquet(f"{dest}/records")
        return cls(*spark.read.parquet(f"{dest}/head").first(), *tables, records)

    def _step(self, parent_nodes: DataFrame, child_nodes: DataFrame) -> DataFrame:
        """Descend one level, adding ``digest`` and ``path`` to each ``(tree, index)`` child from its parent."""
        position = f"int(index % {self.fan_out})"
        siblings = f"slice(children, 1, {position}) AS before, slice(children, {position} + 2, {self.fan_out}) AS after"
        parents = parent_nodes.withColumnRenamed("index", "parent")
        joined = child_nodes.selectExpr(
            "*", f"index DIV {self.fan_out} AS parent"
        ).join(parents, ["tree", "parent"])
        # If the parent record is missing, use a short placeholder digest that never matches. Null would be a hot key.
        digest = f"coalesce(get(children, {position}), unhex(hex(xxhash64(tree, index)))) AS digest"
        return joined.selectExpr(
            *child_nodes.columns,
            digest,
            f"array_append(path, struct({siblings})) AS path",
        )

    def _descend(
        self, tier: str, height: int, roots: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Traverse from each tree's ``(digest, path)`` in ``roots`` to the requested ``(tree, height, index)`` leaves."""
        spans = ", ".join(f"{self.fan_out**level}L" for level in range(max(height, 1)))
        ancestors = requests.selectExpr(
            "*", f"posexplode(array({spans})) AS (level, span)"
        )
        ancestors = ancestors.filter("level > 0 AND level < height").selectExpr(
            "tree", "index DIV span AS index", "level"
        )
        ancestors, roots = materialize(ancestors.distinct(), ["level"]), materialize(
            roots.selectExpr("*", "0L AS index")
        )

        def get_roots_at(level: int) -> DataFrame:
            return roots.filter(f"height = {level}").select(
                "tree", "index", "digest", "path"
            )

        singletons = requests.filter("height = 0").join(
            get_roots_at(0), ["tree", "index"]
        )
        frontier = get_roots_at(height)
        for level in range(height, 0, -1):
            records = self.records.filter(f"tier = '{tier}' AND level = {level}")
            keyed = frontier.selectExpr("*", f"index DIV {_REGION_NODES} AS region")
            parents = keyed.join(records, ["region", "digest"], "left").select(
                "tree", "index", "path", "children"
            )
            if level == 1:
                return self._step(parents, requests).unionByName(singletons)
            frontier = self._step(
                parents, ancestors.filter(f"level = {level - 1}").drop("level")
            ).union(get_roots_at(level - 1))
            frontier = frontier if level % _LEVELS_AT_ONCE else materialize(frontier)
        return singletons

    def prove(self, requests: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to the requested rows of ``leaves`` (all rows by default).

        For each level from leaf to root, the proof lists the siblings ``before`` and ``after`` the node on the path.
        It is null if a record on that path is missing from the stored manifest.
        """
        requests = self.leaves if requests is None else requests
        targets = requests.select("tree", "index", F.struct("*").alias("request"))
        targets = materialize(
            skew_aware_join(
                targets, self.sources.select("tree", "height", "subroot"), ["tree"]
            )
        )

        top_tree_exprs = ["0L AS tree", f"{self.source_levels} AS height"]
        root = F.lit(self.root).cast("string")
        root_node = targets.sparkSession.range(1).selectExpr(
            *top_tree_exprs, f"CAST(array() AS {_SEGMENTS}) AS path"
        )
        trees = materialize(
            targets.selectExpr(
                *top_tree_exprs, "tree AS index", "height AS own_height"
            ).distinct()
        )
        subroots = self._descend(
            "sources",
            self.source_levels,
            root_node.withColumn("digest", F.unhex(root)),
            trees,
        )
        subroots = subroots.selectExpr(
            "index AS tree", "own_height AS height", "digest", "path"
        )

        def hex_encode(segment: Column) -> Column:
            return F.struct(
                *[
                    F.transform(segment[side], _to_hex).alias(side)
                    for side in ("before", "after")
                ]
            )

        proof = F.when(
            F.length("digest") == _DIGEST_BYTES,
            F.transform(F.reverse("path"), hex_encode),
        ).alias("proof")
        leaf_paths = self._descend("rows", self.row_levels, subroots, targets)
        return leaf_paths.select("request.*", "subroot", root.alias("root"), proof)

    def verify(self, received: DataFrame, leaf_column: str = "leaf") -> DataFrame:
        """Verify each row against its published digest in ``leaf_column``.

        Returns the proofs of those leaves, plus ``folded_root`` (recomputed from the received fields) and ``verified``.
        Received rows are deduplicated. A digest missing from the manifest has no proof and fails verification.
        Rows that depend on corrupt stored records also fail verification; they are never dropped from the output.
        """
        claims = received.select(
            F.col(leaf_column).alias("leaf"),
            leaf_digest(self.fields).alias("received_leaf"),
        )
        claims = materialize(claims.distinct())
        proofs = self.prove(salted_join(self.leaves, claims, ["leaf"]))
        unmatched = claims.join(self.leaves.select("leaf").distinct(), "leaf", "anti")
        recomputed = proofs.withColumn(
            "folded_root", folded_root("received_leaf", "proof")
        )
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        return recomputed.unionByName(unmatched, allowMissingColumns=True).withColumn(
            "verified", verified
        )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    dest: str | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash each row's ``fields`` and write the manifest to the new directory ``dest`` (a scratch path by default).

    Leaves are sorted by id within a source, and sources by their UTF-8 bytes, both nulls first; the digest breaks
    ties. Each group of up to ``fan_out`` consecutive nodes is reduced to the SHA-256 of their hex digests until one
    node remains. Duplicate rows are separate leaves, null and empty fields hash differently, and other columns are
    ignored regardless of name. Texts of any length are hashed in full and never shuffled. Empty input produces a
    manifest with a null root. ``head`` is written last, so an interrupted build cannot be opened.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    spark = df.sparkSession
    dest = dest or new_scratch_path(spark, "manifest")

    # The struct makes source a null-safe join key. The serial number spreads duplicate rows across tasks.
    hashed = df.select(
        F.struct(F.col(source).cast("string").cast("binary").alias("name")).alias(
            "source"
        ),
        F.col(id_column).alias("id"),
        F.unhex(leaf_digest(fields)).alias("digest"),
        F.monotonically_increasing_id().alias("serial"),
    )
    hashed = materialize(hashed)
    sizes = materialize(
        hashed.groupBy("source")
        .agg(F.count("*").alias("size"))
        .withColumn("all", F.lit(0))
    )
    trees = with_row_number(sizes, ["all"], ["source"], "tree", "n_trees")
    trees = materialize(
        trees.withColumns(
            {
                "height": _tree_height("size", fan_out),
                "top": _tree_height("n_trees", fan_out),
            }
        )
    )
    n_rows, row_levels, source_levels = (
        trees.agg(F.sum("size"), F.max("height"), F.max("top")).fillna(0).first()
    )

    tree_rows = skew_aware_join(hashed, trees, ["source"]).select(
        "tree", "height", "id", "digest", "serial"
    )
    n_partitions = max(
        math.ceil(n_rows / _LEAVES_PER_RUN), get_shuffle_partitions(spark)
    )
    ranked = materialize(
        with_rank(
            tree_rows, F.struct("tree", "id", "digest", "serial"), n_partitions, "rank"
        ).drop("serial")
    )
    leaves = skew_aware_join(
        ranked, ranked.groupBy("tree").agg(F.min("rank").alias("first")), ["tree"]
    )
    leaves = leaves.withColumn("index", F.col("rank") - F.col("first"))
    row_tier = _build_levels(leaves, row_levels, fan_out)
    sources = materialize(trees.join(_select_roots(row_tier), "tree"))
    source_tier = _build_levels(
        sources.selectExpr("0L AS tree", "top AS height", "tree AS index", "digest"),
        source_levels,
        fan_out,
    )

    records = (
        _records(row_tier, "rows").union(_records(source_tier, "sources")).distinct()
    )
    write_parquet(records, f"{dest}/records", ["tier", "level"])
    leaf_table = leaves.select(
        F.col("id").alias(id_column), _to_hex("digest").alias("leaf"), "tree", "index"
    )
    write_parquet(leaf_table, f"{dest}/leaves")
    source_name = F.col("source.name").cast("string").alias("source")
    write_parquet(
        sources.select(
            source_name, "tree", "size", "height", _to_hex("digest").alias("subroot")
        ),
        f"{dest}/sources",
    )
    metadata = {
        "fields": list(fields),
        "fan_out": fan_out,
        "row_levels": row_levels,
        "source_levels": source_levels,
    }
    head = _select_roots(source_tier).agg(F.max(_to_hex("digest")).alias("root"))
    write_parquet(
        head.withColumns({name: F.lit(value) for name, value in metadata.items()}),
        f"{dest}/head",
    )
    return Manifest.open(spark, dest)
