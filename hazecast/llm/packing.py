"""Pack tokenized documents into as few training sequences as possible.

The whole corpus is treated as one bin-packing problem: Spark computes a histogram of piece lengths, a plan is
built from it (see :mod:`hazecast.llm.packing_plan`), and each piece is assigned to a slot by its rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.batches import Kernel, make_text_udf
from hazecast.llm.columns import columns_except, content_hash, unique_column_name
from hazecast.llm.packing_plan import Layout, best_fit_decreasing, plan_layouts
from hazecast.llm.ranks import with_rank
from hazecast.llm.tokens import WordwiseEncoder, get_max_token_id, broadcast_tokenizer
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize, get_shuffle_partitions, write_parquet

SEQUENCE_CAPACITY = 2_048
SMALL_PIECE_FRACTIONS = (1 / 8, 1 / 4, 1 / 3)

_SLICE_BYTES = 4 << 20
_PIECES_PER_RUN = 50_000
_SLOT_FIELDS = ("length", "first_rank", "pieces", "repeats", "first_sequence", "offset")


def split_into_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = 0,
    vocabulary: str | None = None,
    id_bytes: int = 4,
) -> DataFrame:
    """Return one row per piece: the id, ``piece`` (zero-based), ``start``, ``length``, ``ids_crc32`` and ``ids``.

    Each document is tokenized and terminated with ``eos_token_id``, so a null or empty text is one token.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    Duplicate rows are separate documents, other columns are ignored regardless of name, and empty input gives
    empty output. ``vocabulary`` is the path to a ``tokenizers`` file. Token ids are little-endian integers of
    ``id_bytes`` bytes; the checksum is always computed over the four-byte encoding.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    if max(get_max_token_id(vocabulary), eos_token_id) >= 256**id_bytes:
        raise ValueError(f"the vocabulary's ids do not fit in {id_bytes} bytes")
    load_encoder = broadcast_tokenizer(
        docs.sparkSession, vocabulary, build=WordwiseEncoder
    )

    def split_tokens(tokens: np.ndarray) -> list[tuple]:
        ids = np.append(tokens, eos_token_id).astype("<u4")
        stops = range(len(tokens) % capacity + 1, len(ids) + 1, capacity)
        parts = [(start, ids[start:stop]) for start, stop in zip([0, *stops], stops)]
        return [
            (start, len(part), zlib.crc32(part), part.astype(f"<u{id_bytes}").tobytes())
            for start, part in parts
        ]

    def make_kernel() -> Kernel:
        encoder = load_encoder()
        int_fields = dict.fromkeys(("start", "length", "ids_crc32"), pa.int64())
        arrow_type = pa.list_(pa.struct(int_fields | {"ids": pa.binary()}))
        return lambda texts: pa.array(
            map(split_tokens, encoder.encode(texts)), arrow_type
        )

    return_type = (
        "array<struct<start: bigint, length: bigint, ids_crc32: bigint, ids: binary>>"
    )
    pieces = F.posexplode(
        make_text_udf(make_kernel, return_type, _SLICE_BYTES)(text_column)
    ).alias("piece", "cut")
    return docs.select(id_column, pieces).select(id_column, "piece", "cut.*")


def _build_slot_table(
    layouts: Sequence[Layout], histogram: Mapping[int, int]
) -> pa.Table:
    """Map each slot of each layout to a range of piece ranks, with pieces ranked by length."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    rows, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.slots:
            rows.append(
                (
                    length,
                    next_rank[length],
                    layout.count * repeats,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += layout.count * repeats
            offset += length * repeats
        first_sequence += layout.count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_FIELDS)).T),
        names=_SLOT_FIELDS,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    n_groups: int = 128,
    small_fractions: Sequence[float] = SMALL_PIECE_FRACTIONS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows whose ``length`` is 1 to ``capacity``.

    A larger ``n_groups`` reduces length rounding but increases planning time. Pieces up to a given fraction of the
    capacity are reserved for filling gaps. Each of ``small_fractions`` is tried, along with plain best fit, and the
    plan with the fewest sequences is used. The broadcast plan has at most a few layouts per possible length.
    Pieces of equal length are ordered by a hash of their columns; ``ids`` is excluded from that sort.
    """
    # A materialized serial number distinguishes duplicate rows, so any number of them can be spread across tasks.
    spark = pieces.sparkSession
    serial_column = unique_column_name(pieces, "_serial")
    sort_key = F.struct(
        "length", content_hash(pieces.drop("ids")).alias("tie"), serial_column
    )
    pieces = materialize(
        pieces.withColumn(serial_column, F.monotonically_increasing_id())
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plans = [
        plan_layouts(histogram, capacity, n_groups, fraction)
        for fraction in small_fractions
    ]
    plans.append(best_fit_decreasing([], histogram, capacity))
    slots = _build_slot_table(
        min(plans, key=lambda layouts: sum(layout.count for layout in layouts)),
        histogram,
    )

    rank_column = unique_column_name(pieces, "_rank")
    slot_column = unique_column_name(pieces, "_slot")
    n_partitions = max(
        math.ceil(sum(histogram.values()) / _PIECES_PER_RUN),
        get_shuffle_partitions(spark),
    )
    slot = F.col(slot_column)
    rank_in_slot = F.col(rank_column) - F.col(slot_column)["first_rank"]
    assigned = with_rank(pieces.drop("ids"), sort_key, n_partitions, rank_column).join(
        F.broadcast(
            spark.createDataFrame(slots).select(F.struct("*").alias(slot_column))
        ),
        (F.col("length") == slot["length"])
        & (rank_in_slot >= 0)
        & (rank_in_slot < slot["pieces"]),
    )
    position_columns = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", rank_in_slot, slot["repeats"]),
        "offset": slot["offset"] + rank_in_slot % slot["repeats"] * slot["length"],
    }
    assigned = assigned.withColumns(position_columns)
    if "ids" in pieces.columns:
        assigned = skew_aware_join(
            pieces.drop(*position_columns),
            assigned.select(serial_column, *position_columns),
            [serial_column],
        )
    return assigned.select(
        *columns_except(pieces, [*position_columns, serial_column]), *position_columns
    )


def build_piece_manifest(
    docs: DataFrame, capacity: int = SEQUENCE_CAPACITY, vocabulary: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every piece. Token ids are dropped, so they are never shuffled."""
    return pack_pieces(
        split_into_pieces(docs, capacity=capacity, vocabulary=vocabulary).drop("ids"),
        capacity,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated ``ids``, piece ``offsets`` and ``pieces``."""
    piece = F.struct(*columns_except(packed_pieces, ["ids"])).alias("piece")
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids", piece))).alias(
        "parts"
    )
    grouped = (
        packed_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_parts)
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    ).alias("ids")
    return grouped.select(
        "sequence_id",
        ids,
        F.expr("parts.offset AS offsets"),
        F.expr("parts.piece AS pieces"),
    )


def write_sequences(
    docs: DataFrame,
    path: str,
    capacity: int = SEQUENCE_CAPACITY,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize and pack the documents, write the sequences to a new Parquet directory, and return the written data.

    Token ids use two bytes if the vocabulary fits and four otherwise; the ``id_bytes`` column records the width.
    """
    id_bytes = 2 if get_max_token_id(vocabulary) < 256**2 else 4
    pieces = split_into_pieces(
        docs, capacity=capacity, vocabulary=vocabulary, id_bytes=id_bytes
    )
    sequences = assemble_sequences(pack_pieces(pieces, capacity)).withColumn(
        "id_bytes", F.lit(id_bytes)
    )
    write_parquet(sequences, path)
    return docs.sparkSession.read.schema(sequences.schema).parquet(path)
