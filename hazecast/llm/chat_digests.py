"""Audit formatted chats by computing a digest of each conversation decoded from its trees."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.chat_trees import decode_trees

_DIGEST_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
              unbroken boolean"""
_ROWS_PER_BATCH = 4_096


def _segment_digest_or_bytes(text: Column) -> Column:
    """Return the digest for a single-segment conversation, or else the raw bytes, which must be shuffled."""
    is_single = F.col("segments") == 1
    return F.struct(
        F.when(is_single, F.sha2(text, 256)).alias("sha"),
        F.when(~is_single, text.cast("binary")).alias("bytes"),
    )


def _folded(conv_id: object, segments: Iterator[dict]) -> dict:
    totals = Counter()
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    is_contiguous = True
    for segment in segments:
        is_contiguous &= segment["first_position"] == totals["n_tokens"]
        totals.update(
            {
                name: segment[name]
                for name in ("n_turns", "n_tokens", "loss_chars", "formatted_chars")
            }
        )
        for name, hasher in hashers.items():
            hasher.update(segment[name]["bytes"] or b"")
    digests = {
        f"{name}_sha256": segment[name]["sha"] or hasher.hexdigest()
        for name, hasher in hashers.items()
    }
    return {"conv_id": conv_id, **totals, **digests, "unbroken": is_contiguous}


def compute_conversation_digests(
    trees: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Return one digest row per conversation in the output of :func:`~hazecast.llm.chat_trees.format_trees`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    ``loss_chars`` characters selected by the loss mask. ``unbroken`` is true if token positions are contiguous
    across segments. Segments are hashed incrementally in order, so a long conversation is never fully in memory.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    segments_df = decode_trees(trees, vocabulary).select(
        *("conv_id", "segment", "first_position", "n_tokens"),
        F.size("turns").alias("n_turns"),
        _segment_digest_or_bytes(F.array_join(lines, "")).alias("turns"),
        F.length("loss_text").alias("loss_chars"),
        _segment_digest_or_bytes(F.col("loss_text")).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )
    schema = StructType(
        [segments_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        rows = (
            _folded(*group)
            for group in groupby(segments, key=lambda segment: segment["conv_id"])
        )
        return (
            pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))
            for chunk in batched(rows, _ROWS_PER_BATCH)
        )

    return (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(hash_partition, schema)
    )
