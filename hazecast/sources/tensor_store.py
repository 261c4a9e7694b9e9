"""Content-addressed tensor storage that deduplicates identical tensors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.operators.skew import skew_aware_join, salted_join
from hazecast.session import materialize
from hazecast.sources.store import Table

TENSOR_REFS_TYPE = "array<struct<tensor_name: string, digest: string, pack: bigint>>"

# Casting to string makes all NaNs hash equally and keeps nulls from being skipped. Adding zero normalizes -0 to 0.
_DIGEST_EXPR = "sha2(string(shape) || string(transform(weights, number -> double(number) + 0D)), 256) AS digest"
_TENSORS_PER_TASK = 1_024


class TensorStore:
    """A deduplicated tensor store made up of a ``tensors`` table and a ``digests`` index.

    ``tensors`` is partitioned by *pack*, the set of tensors first introduced by a run. ``digests`` maps each
    digest to its pack. Packs are content-addressed, immutable and fully written before they are referenced.
    Readers open only the directories of the packs they reference.
    """

    def __init__(self, folder: Folder):
        schema = "pack bigint, digest string, shape array<int>, weights array<double>"
        self.packs = Table(folder / "tensors", schema, ["pack"])
        self._digests = Table.bucketed(
            folder / "digests", "digest string, pack bigint", "digest"
        )

    def put(self, tensors_df: DataFrame) -> DataFrame:
        """Store the new tensors in ``(run_id, tensor_name, shape, weights)`` rows.

        Return each run's tensor references as a :data:`TENSOR_REFS_TYPE` column.
        """
        self._digests.recover()
        hashed_df = materialize(
            tensors_df.selectExpr("run_id", "tensor_name", _DIGEST_EXPR)
        )
        deduplicated_df = hashed_df.groupBy("digest").agg(
            F.expr("min(struct(run_id, tensor_name)) AS first")
        )
        new_pack_expr = "bit_xor(IF(pack IS NULL, xxhash64(digest), 0)) OVER (PARTITION BY first.run_id)"
        assignments_df = materialize(
            deduplicated_df.join(
                self._digests.read(hashed_df), "digest", "left"
            ).selectExpr(
                "digest",
                "first.*",
                "pack IS NULL AS is_new",
                f"coalesce(pack, {new_pack_expr}) AS pack",
            )
        )
        if not (new_df := assignments_df.filter("is_new")).isEmpty():
            self.packs.replace(
                skew_aware_join(tensors_df, new_df, ["run_id", "tensor_name"])
            )
            self._digests.upsert(new_df, ["digest"])
        refs_expr = (
            "sort_array(collect_list(struct(tensor_name, digest, pack))) AS tensors"
        )
        return (
            skew_aware_join(
                hashed_df, assignments_df.select("digest", "pack"), ["digest"]
            )
            .groupBy("run_id")
            .agg(F.expr(refs_expr))
        )

    def get(self, refs_df: DataFrame) -> DataFrame:
        """Resolve each row's ``digest`` and ``pack`` to the referenced tensor's ``shape`` and ``weights``."""
        # An interrupted commit can hide other packs stored in the same buckets.
        self.packs.recover()
        join_keys = ["pack", "digest"]
        resolved_df = salted_join(
            refs_df,
            self.packs.read(refs_df),
            join_keys,
            rows_per_task=_TENSORS_PER_TASK,
        )
        return resolved_df.drop(*join_keys)
