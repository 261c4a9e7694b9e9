"""SimHash near-duplicate detection, using Golay-code keys for candidate generation.

A fingerprint is split into three segments. At a Hamming distance of up to five, two segments differ in at most
two bits each, and such segments share a Golay key. Similar fingerprints therefore always collide on a pair of
keys, after which their distance is verified. The result is identical to an all-pairs comparison.

Fingerprints are deduplicated first. Rows are shuffled by the first key and only as much of the second as is
needed to keep cells small; the rest is expanded within tasks. Tasks emit spanning edges rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm import golay
from hazecast.llm.batches import to_utf8_bytes, gathered, find_run_starts, make_text_udf
from hazecast.llm.columns import columns_except, content_hash, unique_column_name
from hazecast.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    build_star_edges,
    union_sets,
    with_component_min,
)
from hazecast.llm.tiles import assign_tiles
from hazecast.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Bit offsets and masks of the three fingerprint segments.
_SEGMENT_SHIFTS = np.array([0, 22, 43])
_SEGMENT_MASKS = np.array([(1 << 22) - 1, (1 << 21) - 1, (1 << 21) - 1])
_NUM_PRIMARY_KEYS = len(_SEGMENT_SHIFTS) * golay.NUM_KEYS
_MEAN_KEY_PAIRS = 85
_MAX_SUPPORTED_DISTANCE = 2 * golay.TOLERATED_ERRORS + 1

_SHINGLES_PER_BATCH = 65_535
_ROWS_PER_BATCH = 50_000
_SMALL_BUCKET_SIZE = 64


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and repeated shingles count every time. A text with
    fewer than ``shingle_words`` words forms a single shingle; a null text or one without words hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in to_utf8_bytes(texts)],
            pa.int64(),
        )

    return make_text_udf(lambda: fingerprint_batch, "bigint")(text)


def _compute_segment_keys(
    fingerprints: np.ndarray, segment: np.ndarray | int, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    segment = segment % len(_SEGMENT_SHIFTS)
    return golay.compute_fuzzy_keys(
        fingerprints >> _SEGMENT_SHIFTS[segment] & _SEGMENT_MASKS[segment], table
    )


def _cells(fingerprints: DataFrame, num_splits: int, table: np.ndarray) -> DataFrame:
    """Map fingerprints to cells, each encoding a segment, one of its keys, and the next segment's key modulo ``num_splits``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for segment in range(len(_SEGMENT_SHIFTS)):
                node_idx, primary_keys = _compute_segment_keys(nodes, segment, table)
                key_idx, secondary_keys = _compute_segment_keys(
                    nodes[node_idx], segment + 1, table
                )
                key_idx, split_ids = np.divmod(
                    np.unique(key_idx * num_splits + secondary_keys % num_splits),
                    num_splits,
                )
                cell_ids = (
                    segment * golay.NUM_KEYS + primary_keys[key_idx]
                ) * num_splits + split_ids
                yield pa.record_batch(
                    {
                        "cell": cell_ids.astype(np.int32),
                        "node": nodes[node_idx[key_idx]],
                    }
                )

    return fingerprints.mapInArrow(assign_cells, "cell int, node bigint")


def _union_close_members(
    buckets: np.ndarray,
    members: np.ndarray,
    nodes: np.ndarray,
    labels: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Union the members of each bucket that are within ``max_distance`` of each other.

    Each member in turn is the pivot and is compared with those after it. The largest set is sorted last and
    needs no pivot, so a bucket of near duplicates terminates soon after it has merged into a single set.
    """
    num_pivots = 1
    while len(buckets):
        member_labels = labels[members]
        order = np.lexsort((member_labels, np.bincount(labels)[member_labels], buckets))
        buckets = buckets[order]
        members = members[order]
        member_labels = member_labels[order]
        starts = find_run_starts(buckets)
        sizes = np.diff(starts, append=len(buckets))
        bucket_start = np.repeat(starts, sizes)
        remaining = np.flatnonzero(
            np.repeat(member_labels[starts] != member_labels[starts + sizes - 1], sizes)
        )
        for pivot in range(num_pivots):
            remaining = remaining[remaining > bucket_start[remaining] + pivot]
            left = members[bucket_start[remaining] + pivot]
            right = members[remaining]
            is_close = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            labels = union_sets(labels, left[is_close], right[is_close])
        buckets = buckets[remaining]
        members = members[remaining]
        num_pivots = min(2 * num_pivots, _SMALL_BUCKET_SIZE)
    return labels


def _link_tiles(
    tiles: pa.Table, num_splits: int, table: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    cell_ids = tiles["cell"].to_numpy()
    fingerprints = tiles["node"].to_numpy()
    nodes, members = np.unique(fingerprints, return_inverse=True)
    row_idx, secondary_keys = _compute_segment_keys(
        fingerprints, cell_ids // num_splits // golay.NUM_KEYS + 1, table
    )
    in_cell = secondary_keys % num_splits == cell_ids[row_idx] % num_splits
    keys = (_compute_tile_ids(tiles)[row_idx] * golay.NUM_KEYS + secondary_keys)[
        in_cell
    ]
    members = members[row_idx[in_cell]]
    _, buckets, sizes = np.unique(keys, return_inverse=True, return_counts=True)

    is_small = (1 < sizes[buckets]) & (sizes[buckets] <= _SMALL_BUCKET_SIZE)
    is_large = sizes[buckets] > _SMALL_BUCKET_SIZE
    labels = _union_close_members(
        buckets[is_small], members[is_small], nodes, np.arange(len(nodes)), max_distance
    )
    # Subdivide large buckets by the pigeonhole principle: a close pair agrees on one of max_distance + 1 interleaved bands.
    buckets = buckets[is_large]
    members = members[is_large]
    for first_bit in range(max_distance + 1):
        band_mask = np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        _, band_keys = np.unique(
            nodes[members].view(np.uint64) & band_mask, return_inverse=True
        )
        labels = _union_close_members(
            buckets * len(members) + band_keys, members, nodes, labels, max_distance
        )
    return build_star_edges(nodes, labels)


def _compute_tile_ids(tiles: pa.Table) -> np.ndarray:
    keys = np.column_stack([tiles[name].to_numpy() for name in ("cell", "low", "high")])
    return np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)])


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = 100_000
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all ``node`` pairs within ``max_distance``.

    A task holds at most about two blocks of ``block_rows`` fingerprints from any one cell.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    distinct_nodes = materialize(fingerprints.select("node").distinct())
    table = golay.build_error_table()
    target_cell_count = 2 * _MEAN_KEY_PAIRS * distinct_nodes.count() / block_rows
    num_splits = min(
        max(math.ceil(target_cell_count / _NUM_PRIMARY_KEYS), 1), golay.NUM_KEYS
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for rows in gathered(batches, _ROWS_PER_BATCH):
            rows = pa.concat_tables([*pending, rows])
            last_tile_start = find_run_starts(_compute_tile_ids(rows))[-1]
            pending = [rows[last_tile_start:]]
            if last_tile_start:
                yield _link_tiles(
                    rows[:last_tile_start], num_splits, table, max_distance
                )
        yield from (
            _link_tiles(rows, num_splits, table, max_distance) for rows in pending
        )

    tile_columns = ["cell", "low", "high"]
    tiles = assign_tiles(
        _cells(distinct_nodes, num_splits, table), ["cell"], block_rows
    ).select(*tile_columns, "node")
    return (
        tiles.repartition(*tile_columns)
        .sortWithinPartitions(*tile_columns)
        .mapInArrow(generate_edges, EDGE_SCHEMA)
    )


def _identity(id_column: str, text_column: str) -> Column:
    """Return a key that sorts documents by id, nulls last, and distinguishes different texts with the same id."""
    return F.struct(
        F.isnull(id_column).alias("no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text"),
    )


def _group_near_duplicates(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    edges_per_task: int,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    hashed = docs.select(
        _identity(id_column, text_column).alias("identity"),
        simhash_fingerprint(text_column, shingle_words).alias("node"),
    )
    fingerprints = materialize(hashed.select("identity.*", "node"))
    doc_key = F.struct("no_id", "id", "text")
    grouped = with_component_min(
        fingerprints,
        build_similarity_edges(fingerprints, max_distance),
        doc_key,
        edges_per_task,
    )
    return grouped.select(doc_key.alias("identity"), "node", "least")


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in its component.

    Fingerprints are connected at a Hamming distance of at most ``max_distance``, including those of texts without
    words. Rows that share an id are separate documents. A group with only null ids has a null ``component_id``.
    Texts are never truncated, other columns are ignored regardless of name, and empty input gives empty output.
    """
    return _group_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance, edges_per_task
    ).select(
        F.col("identity.id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("least.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` group: one with the smallest id.

    Null ids sort last and ties are broken by content. Exact duplicates collapse to one row, as do all texts without words.
    """
    join_key = unique_column_name(docs, "_identity")
    row_number_column = unique_column_name(docs, "_copy")
    grouped = _group_near_duplicates(
        docs, id_column, text_column, shingle_words, max_distance, EDGES_PER_TASK
    )
    representatives = (
        grouped.filter("identity = least")
        .select(F.to_json("identity").alias(join_key))
        .distinct()
    )
    # Duplicate rows are pruned before the shuffle. Only an inner join on a flat key reuses that
    # shuffle: a semi join is pushed below the window, and a struct key is rehashed.
    row_number = F.row_number().over(
        Window.partitionBy(join_key).orderBy(content_hash(docs))
    )
    deduplicated = (
        docs.withColumn(join_key, F.to_json(_identity(id_column, text_column)))
        .withColumn(row_number_column, row_number)
        .filter(F.col(row_number_column) == 1)
    )
    return deduplicated.join(representatives, join_key).select(*columns_except(docs))
