r"""Format chat conversations as prefix trees, so that shared leading turns are emitted only once.

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. In roles and texts, backslashes
are doubled and a backslash is inserted after the ``<`` of a control string, so any text round-trips unchanged.

Sorting conversations by their turns yields the leaves of the prefix tree in depth-first order. Spark ranks the
turn hashes and splits conversations with the same first turn into fixed-size bundles. This spreads a skewed first
turn across tasks and depends only on the conversations themselves. Within a bundle, each conversation adds only
the turns after its common prefix with the previous one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.columns import sanitize_text
from hazecast.llm.tokens import Decoder, WordwiseEncoder, decoder, broadcast_tokenizer
from hazecast.operators.skew import skew_aware_join, top_n_per_group, with_row_number
from hazecast.session import materialize

TRAINED_ROLE = "assistant"

_TURN_START = "<turn>"
_TEXT_START = "<text>"
_TURN_END = "</turn>\n"
_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_RENDERED_TURN_PATTERN = re.compile(
    f"{_TURN_START}(.*?){_TEXT_START}(.*?){_TURN_END}", re.DOTALL
)
_ENCODE_BATCH_SIZE = 1_024
_ROWS_PER_BATCH = 64

_TREE_ID_TYPE = "struct<conv_id: {id_type}, segment: bigint>"
_TREE_SCHEMA = (
    f"tree_id {_TREE_ID_TYPE}, parent struct<tree_id: {_TREE_ID_TYPE}, node: int>, "
    "input_ids array<int>, position_ids array<bigint>, loss_weights array<int>, "
    "nodes array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>, "
    "members array<struct<conv_id: {id_type}, segment: bigint, segments: bigint, node: int>>"
)
_DECODED_SCHEMA = (
    "conv_id {id_type}, segment bigint, segments bigint, formatted string, "
    "turns array<struct<role: string, text: string>>, loss_text string, first_position bigint, n_tokens bigint"
)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


@dataclass(frozen=True)
class _EncodedTurn:
    turn: Turn
    ids: np.ndarray
    trained: np.ndarray


def _encode_turns(
    turns: Sequence[Turn], encoder: WordwiseEncoder
) -> dict[Turn, _EncodedTurn]:
    """Tokenize each turn's text separately from its markers, so that no token crosses a loss mask boundary."""
    rendered = (
        (_TURN_START + escape(role) + _TEXT_START, escape(text), _TURN_END)
        for role, text in turns
    )
    parts = list(chain.from_iterable(rendered))
    encoded = {}
    for turn, part_ids in zip(turns, batched(encoder.encode(pa.array(parts)), 3)):
        loss_mask = np.repeat(
            [False, turn[0] == TRAINED_ROLE, False], list(map(len, part_ids))
        )
        encoded[turn] = _EncodedTurn(
            turn, np.concatenate(part_ids).astype(np.int32), loss_mask
        )
    return encoded


@dataclass
class _Node:
    encoded: _EncodedTurn
    number: int
    start: int
    position: int
    attends: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.encoded.ids)

    def child(self, encoded: _EncodedTurn, index: int, start: int) -> _Node:
        is_adjacent = self.attends and self.attends[-1][1] == self.start
        tail_spans = (
            [(self.attends[-1][0], self.end)]
            if is_adjacent
            else [*self.attends[-1:], (self.start, self.end)]
        )
        return _Node(
            encoded,
            index,
            start,
            self.position + len(self.encoded.ids),
            self.attends[:-1] + tail_spans,
        )


@dataclass
class _TreeBuilder:
    """Incremental prefix tree builder. ``path`` holds the nodes of the most recently added conversation."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    members: list[tuple] = field(default_factory=list)

    def _n_shared(self, turns: Sequence[_EncodedTurn]) -> int:
        pairs = enumerate(zip(self.path, turns))
        mismatch_depths = (
            depth
            for depth, (node, encoded) in pairs
            if node.encoded.turn != encoded.turn
        )
        return next(mismatch_depths, min(len(self.path), len(turns)))

    def has_room(self, turns: Sequence[_EncodedTurn], max_tokens: int) -> bool:
        """Check that a conversation shares a prefix with this tree and that any new tokens fit in ``max_tokens``."""
        prefix_length = self._n_shared(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        return prefix_length > 0 and (
            n_new_tokens == 0 or self.nodes[-1].end + n_new_tokens <= max_tokens
        )

    def add(self, member: tuple, turns: Sequence[_EncodedTurn]) -> None:
        del self.path[self._n_shared(turns) :]
        for encoded in turns[len(self.path) :]:
            if self.path:
                node = self.path[-1].child(encoded, len(self.nodes), self.nodes[-1].end)
            else:
                node = _Node(encoded, 0, 0, 0, [])
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.uses += 1
        self.members.append((*member, self.path[-1].number))

    def row(self) -> dict:
        positions = [
            node.position + np.arange(len(node.encoded.ids)) for node in self.nodes
        ]
        return {
            "tree_id": self.members[0][:2],
            "input_ids": np.concatenate([node.encoded.ids for node in self.nodes]),
            "position_ids": np.concatenate(positions),
            "loss_weights": np.concatenate(
                [node.encoded.trained * np.int32(node.uses) for node in self.nodes]
            ),
            "nodes": [(node.start, node.end, node.attends) for node in self.nodes],
            "members": self.members,
        }


def _assign_bundles(df: DataFrame, max_members: int, max_turns: int) -> DataFrame:
    """Return ``(key, bundle, has_long)`` for conversations that share a first turn or are long. Shuffles no text."""
    hashed = df.select("key", "turn", "role", F.xxhash64("role", "text").alias("hash"))
    prefixes = top_n_per_group(
        hashed,
        ["key"],
        [F.asc_nulls_last("turn"), "role", "hash"],
        max_turns + 1,
        "depth",
    )
    paths = prefixes.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(depth, hash))).hash AS path")
    )
    paths = materialize(paths.selectExpr("*", "path[0] AS opening"))
    ranked = with_row_number(paths, ["opening"], ["path", "key"], "rank", "uses")
    bundled = ranked.selectExpr(
        "*", f"xxhash64(opening, rank DIV {max_members}) AS bundle"
    )
    flagged = bundled.selectExpr(
        "*", f"bool_or(size(path) > {max_turns}) OVER (PARTITION BY bundle) AS has_long"
    )
    return materialize(
        flagged.where("uses > 1 OR has_long").select("key", "bundle", "has_long")
    )


def _collect_turns(df: DataFrame, sort_key: Column) -> DataFrame:
    """Aggregate each segment into one row of ordered ``roles`` and ``texts``, with the turn hashes as ``path``."""
    turns = F.sort_array(F.collect_list(F.struct(sort_key, "role", "text"))).alias(
        "turns"
    )
    grouped = df.groupBy("bundle", "key", "segment", "segments").agg(turns)
    path_expr = "transform(turns, turn -> xxhash64(turn.role, turn.text)) AS path"
    return grouped.selectExpr(
        "* EXCEPT (turns)", "turns.role AS roles", "turns.text AS texts", path_expr
    )


def _build_single_segments(df: DataFrame) -> DataFrame:
    """Build one segment per short conversation, co-locating each bundle in one partition with a single shuffle."""
    partitioned = df.repartition("bundle").selectExpr(
        "*", "0L AS segment", "1L AS segments"
    )
    return _collect_turns(partitioned, F.struct(F.isnull("turn"), "turn")).selectExpr(
        "*", "0L AS context"
    )


def _split_into_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into segments of ``max_turns`` turns; ``context`` is a hash of all preceding segments."""
    numbered = with_row_number(
        materialize(df),
        ["key"],
        [F.asc_nulls_last("turn"), "role", "text"],
        "depth",
        "n_turns",
    )
    segmented = numbered.selectExpr(
        "*",
        f"depth DIV {max_turns} segment",
        f"(n_turns - 1) DIV {max_turns} + 1 segments",
    )
    segments = materialize(_collect_turns(segmented, F.col("depth")))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    context = (
        F.bit_xor(F.xxhash64("segment", "path")).over(preceding_window).alias("context")
    )
    contexts = segments.select("key", "segment", context)
    return segments.join(contexts, ["key", "segment"]).repartition("bundle", "segment")


def _link_parent_trees(trees: DataFrame) -> DataFrame:
    """Set ``parent`` on trees that continue a conversation and offset their positions by the preceding tokens."""
    trees = materialize(trees)
    lengths_expr = "transform(members, member -> struct(member, position_ids[nodes[member.node].end - 1] + 1 AS n_tokens))"
    members = trees.selectExpr("tree_id", f"inline({lengths_expr})").select(
        "tree_id", "member.*", "n_tokens"
    )
    window = Window.partitionBy("conv_id").orderBy("segment")
    parent = F.lag(F.struct("tree_id", "node")).over(window)
    links = members.withColumns(
        {"parent": parent, "shift": F.sum("n_tokens").over(window) - F.col("n_tokens")}
    )
    links = links.where("tree_id = struct(conv_id, segment)").select(
        "tree_id", "parent", "shift"
    )
    shifted = F.transform("position_ids", lambda position: position + F.col("shift"))
    return (
        trees.drop("parent")
        .join(links, "tree_id")
        .withColumn("position_ids", shifted)
        .select(*trees.columns)
    )


def _iter_encoded_segments(
    batches: Iterator[pa.RecordBatch], load_encoder: Callable[[], WordwiseEncoder]
) -> Iterator[tuple[tuple, tuple, list[_EncodedTurn]]]:
    """Yield ``(group key, member, encoded turns)`` for each segment.

    Only segments with the same group key can share a tree. Duplicate turns within a batch slice are encoded once.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, _ENCODE_BATCH_SIZE):
            rows = batch.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            turns_by_row = [list(zip(row["roles"], row["texts"])) for row in rows]
            encoded = _encode_turns(
                list(set(chain.from_iterable(turns_by_row))), load_encoder()
            )
            for row, turns in zip(rows, turns_by_row):
                group_key = row["bundle"], row["segment"], row["context"]
                yield group_key, (
                    row["key"]["conv_id"],
                    row["segment"],
                    row["segments"],
                ), [encoded[turn] for turn in turns]


def _to_record_batches(
    rows: Iterator[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    return (
        pa.RecordBatch.from_pylist(chunk, arrow_schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


def format_trees(
    turns: DataFrame,
    max_tokens: int = 8_192,
    max_members: int = 1_024,
    max_turns: int = 512,
    vocabulary: str | None = None,
) -> DataFrame:
    """Build prefix trees from ``(conv_id, turn, role, text)`` rows and return one row per tree.

    - ``tree_id``: the ID of the tree's first member.
    - ``parent``: null, or the ``tree_id`` and ``node`` that this tree continues from. All of its tokens attend
      to that node and to everything that node attends to.
    - ``input_ids``: the tokens of the tree's turns, in depth-first order.
    - ``position_ids``: each token's position within the conversations that contain it.
    - ``loss_weights``: for assistant text, the number of the tree's conversations that share the token; otherwise 0.
    - ``nodes``: each turn's token span. A turn attends causally to itself and to the spans in ``attends``.
    - ``members``: the conversations, each with its last ``node`` in this tree.

    When a tree would exceed ``max_tokens`` or ``max_members``, a new tree is started and repeats the shared turns.
    Nothing is truncated: a conversation over ``max_tokens`` gets its own tree, and every ``max_turns`` turns it
    continues in a new ``segment`` with its full context. The output does not depend on the input partitioning.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows count as separate turns.
    Conversations that differ in which turns tie for the first position may end up in separate trees. Null roles
    and texts are treated as empty, rows with a null ``conv_id`` form one conversation, other columns are ignored
    regardless of their names, and empty input produces no trees.
    """
    load_encoder = broadcast_tokenizer(
        turns.sparkSession,
        vocabulary,
        special_tokens_as_text=True,
        build=WordwiseEncoder,
    )
    schema = StructType.fromDDL(
        _TREE_SCHEMA.format(id_type=dict(turns.dtypes)["conv_id"])
    )

    def iter_tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, group in groupby(
            _iter_encoded_segments(batches, load_encoder),
            key=lambda segment: segment[0],
        ):
            builder = _TreeBuilder()
            for _, member, encoded_turns in group:
                if builder.members and not builder.has_room(encoded_turns, max_tokens):
                    yield builder.row()
                    builder = _TreeBuilder()
                builder.add(member, encoded_turns)
            yield builder.row()

    def build_trees(segments: DataFrame) -> DataFrame:
        sorted_segments = segments.sortWithinPartitions(
            "bundle", "segment", "context", "path", "key"
        ).drop("path")
        return sorted_segments.mapInArrow(
            lambda batches: _to_record_batches(iter_tree_rows(batches), schema), schema
        )

    df = turns.select(
        F.struct("conv_id").alias("key"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    bundles = _assign_bundles(df, max_members, max_turns)
    df = skew_aware_join(df, bundles, ["key"], "left").withColumn(
        "bundle", F.coalesce("bundle", F.xxhash64("key"))
    )
    trees = build_trees(_build_single_segments(df.where("has_long IS NOT TRUE")))
    if bundles.where("has_long").isEmpty():
        return trees
    return trees.union(
        _link_parent_trees(
            build_trees(_split_into_segments(df.where("has_long"), max_turns))
        )
    )


def decode_trees(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode each member of the :func:`format_trees` output, using only the tokens and attention spans.

    Each row has ``conv_id``, ``segment``, ``segments``, the ``formatted`` text, the ``turns`` parsed from it,
    ``loss_text`` (all text covered by the loss mask, unescaped), ``first_position`` and ``n_tokens``.
    """
    load_decoder = broadcast_tokenizer(trees.sparkSession, vocabulary, build=decoder)
    id_type = (
        trees.schema["members"].dataType.elementType["conv_id"].dataType.simpleString()
    )
    schema = StructType.fromDDL(_DECODED_SCHEMA.format(id_type=id_type))

    def decode_path(tree: pa.StructScalar, node: dict, detokenize: Decoder) -> dict:
        token_indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in (*node["attends"], node)]
        )
        ids, weights = (
            tree[name].values.to_numpy()[token_indices]
            for name in ("input_ids", "loss_weights")
        )
        formatted = detokenize(ids)
        loss_runs = np.split(ids, np.flatnonzero(np.diff(weights > 0)) + 1)[1::2]
        return {
            "formatted": formatted,
            "turns": [
                (unescape(role), unescape(text))
                for role, text in _RENDERED_TURN_PATTERN.findall(formatted)
            ],
            "loss_text": "".join(unescape(detokenize(run)) for run in loss_runs),
            "first_position": tree["position_ids"][0].as_py(),
            "n_tokens": len(ids),
        }

    def iter_decoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            detokenize = load_decoder()
            for tree in batch.to_struct_array():
                for node_index, members in groupby(
                    tree["members"].as_py(), key=lambda member: member["node"]
                ):
                    decoded = decode_path(
                        tree, tree["nodes"][node_index].as_py(), detokenize
                    )
                    yield from (member | decoded for member in members)

    projected = trees.select(
        "input_ids", "position_ids", "loss_weights", "nodes", "members"
    )
    return projected.mapInArrow(
        lambda batches: _to_record_batches(iter_decoded_rows(batches), schema), schema
    )
