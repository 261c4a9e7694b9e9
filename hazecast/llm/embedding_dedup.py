"""Near-duplicate vector detection by collision counting on sorted random projections (Huang et al., 2015).

Two unit vectors at distance ``r`` differ by N(0, r^2) in a Gaussian projection. They collide in that projection if
one falls into the window centred on the other. Pairs that collide in enough projections are verified by exact
cosine similarity. The required collision count is calibrated so that a pair at the threshold is rarely missed.

Candidates are generated from the sorted projections regardless of input size. Each label's vectors are split on the
first projection into two ranges that overlap by one window. Each range is then split recursively on the next
projection until it fits in a task, where each query is compared only with the vectors within the search radius in
one more sorted projection. Candidate generation uses sketches of one byte per projection; full vectors are joined
back only for candidate pairs. Identical vectors are deduplicated first and weighted by their number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.components import EDGE_SCHEMA, union_sets, with_component_min
from hazecast.operators.skew import skew_aware_join, salted_join
from hazecast.session import materialize, parallelism

_ROWS_PER_TASK = 50_000
_QUERY_BATCH_SIZE = 64
_WINDOW_DEVIATIONS = 2.0
# Projections are quantized to this many steps per half window, then clipped so that differences fit in a byte.
_WINDOW_STEPS = 8
_MAX_QUANTIZED_VALUE = 63
# A split must eliminate at least 10% of its range's pairs. Each split level uses one bit of a long.
_MAX_SPLIT_RATIO = 0.9
_MAX_SPLITS = 62
_RANGE_KEYS = ("group", "range")
_TILE_KEYS = (*_RANGE_KEYS, "low", "high")


@dataclass(frozen=True)
class CollisionSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Within a range, a pair exactly at ``min_cosine`` is missed with probability at most ``miss_rate``. Each split
    leading to that range loses about another 0.1% of such pairs, and far fewer of the more similar ones. A task
    holds two blocks of about ``block_rows`` vectors at a time.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-5
    projections: int = 32
    block_rows: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
        if not (0 < self.projections < 256 and 0 < self.block_rows <= 16_384):
            raise ValueError("projections must be 1 to 255, and block_rows 1 to 16,384")

    @property
    def half_window(self) -> float:
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """The highest count that a pair at the threshold fails to reach with probability at most ``miss_rate / 2``."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate / 2 for probability in binomial_cdf)

    @property
    def reach(self) -> int:
        """The search radius around a query, in quantization steps, sized for the other half of ``miss_rate``."""
        return math.ceil(
            NormalDist().inv_cdf(1 - self.miss_rate / 4)
            / _WINDOW_DEVIATIONS
            * _WINDOW_STEPS
        )


DEFAULT_COLLISION_SETTINGS = CollisionSettings()


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a float64 matrix, along with its row norms.

    Rows are scaled by powers of two, which prevents overflow when squaring without changing any cosine.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _compute_sketches(distinct_df: DataFrame, settings: CollisionSettings) -> DataFrame:
    """Return ``(group, node, sketch)``, where the sketch holds the vector's quantized random projections.

    Rounding down never separates a colliding pair.
    """

    def project(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        quantized = np.empty((len(vectors), settings.projections), np.int8)
        for dim in np.unique(dims):
            directions = np.random.default_rng([settings.seed, 1]).standard_normal(
                (dim, settings.projections)
            )
            matrix, norms = _matrix(vectors.filter(dims == dim))
            projected = (
                matrix
                @ directions
                / norms[:, None]
                * (_WINDOW_STEPS / settings.half_window)
            )
            quantized[dims == dim] = np.floor(projected).clip(
                -_MAX_QUANTIZED_VALUE, _MAX_QUANTIZED_VALUE
            )
        return pa.FixedSizeListArray.from_arrays(
            quantized.ravel(), settings.projections
        ).cast(pa.list_(pa.int8()))

    return distinct_df.select(
        "group",
        "node",
        F.arrow_udf(project, "array<tinyint>")("vector").alias("sketch"),
    )


def _build_rank_histogram(
    df: DataFrame, settings: CollisionSettings, allow_split: bool
) -> DataFrame:
    """Build a histogram of ``value`` per range, with each value's rank and the rank bounds of its search radius.

    A range that is too large for one task gets a ``cut``: the split point that minimizes the number of pairs
    remaining on its two sides.
    """
    range_window = Window.partitionBy(*_RANGE_KEYS)

    def count_below(offset: int) -> Column:
        preceding = range_window.orderBy("value").rangeBetween(
            Window.unboundedPreceding, offset - 1
        )
        return F.zeroifnull(F.sum("count").over(preceding))

    rank_offsets = {
        "rank": 0,
        "first": -settings.reach,
        "beyond": settings.reach + 1,
        "overlapped": _WINDOW_STEPS,
    }
    counts_df = (
        df.groupBy(*_RANGE_KEYS, "value")
        .count()
        .withColumn("total", F.sum("count").over(range_window))
    )
    ranked_df = counts_df.withColumns(
        {name: count_below(offset) for name, offset in rank_offsets.items()}
    )
    pair_ratio = F.expr(
        "(pow(overlapped, 2) + pow(total - rank, 2)) / pow(total, 2) AS share"
    )
    best_split = F.min(F.struct(pair_ratio, "value")).over(range_window)
    should_split = (
        F.lit(allow_split)
        & (F.col("total") > 2 * settings.block_rows)
        & (best_split["share"] < _MAX_SPLIT_RATIO)
    )
    return materialize(
        ranked_df.withColumn("cut", F.when(should_split, best_split["value"])).drop(
            "overlapped"
        )
    )


def _assign_ranges(sketches_df: DataFrame, settings: CollisionSettings) -> DataFrame:
    """Recursively partition the sketches, returning one row per vector and leaf range with its rank in that range.

    Vectors in the overlap of a split are replicated to both sides, and the upper copy is flagged in the ``guest``
    bitmask. Two vectors flagged for the same split need only be compared on the lower side.
    """
    pending_df = sketches_df.selectExpr("*", "1L AS range", "0L AS guest")
    leaf_dfs = []
    for depth in count():
        pending_df = materialize(
            pending_df.withColumn(
                "value", F.col("sketch")[depth % settings.projections].cast("int")
            )
        )
        histogram_df = _build_rank_histogram(pending_df, settings, depth < _MAX_SPLITS)
        ranked_df = skew_aware_join(pending_df, histogram_df, [*_RANGE_KEYS, "value"])
        leaf_dfs.append(ranked_df.filter("cut IS NULL AND beyond - first > 1"))
        if histogram_df.filter("cut IS NOT NULL").isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs)
        is_lower = f"value < cut + {_WINDOW_STEPS}"
        side_expr = (
            f"explode(sequence(IF({is_lower}, 0, 1), IF(value >= cut, 1, 0))) AS side"
        )
        replica_mask_expr = (
            f"guest + IF(side = 1 AND {is_lower}, {1 << depth}L, 0) AS guest"
        )
        split_df = ranked_df.filter("cut IS NOT NULL").selectExpr("*", side_expr)
        pending_df = split_df.selectExpr(
            *sketches_df.columns, "2 * range + side AS range", replica_mask_expr
        )


def _assign_range_tiles(ranked_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign rows to tiles, normally one tile per range.

    Only a dense cluster leaves a range oversized. Such a range is divided into blocks by rank, with one tile for
    each pair of blocks within the search radius.
    """

    def block_expr(rank_expr: str) -> str:
        return f"IF(total > {2 * block_rows}, ({rank_expr}) DIV {block_rows}, 0)"

    partner_expr = f"explode(sequence({block_expr('first')}, {block_expr('beyond - 1')})) AS partner"
    paired_df = ranked_df.selectExpr(
        "*",
        f"{block_expr('rank + pmod(xxhash64(node), count)')} AS block",
        partner_expr,
    )
    tile_key_exprs = (
        *_RANGE_KEYS,
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    return paired_df.selectExpr(
        *tile_key_exprs, "block", "node", "value", "guest", "sketch"
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """For each query and point, count the projections (columns) in which the point is inside the query's window."""
    distances = queries.T[:, :, None] - points.T[:, None, :]
    return (
        (np.abs(distances, distances) <= half_window)
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def _iter_candidate_pairs(
    tile: pa.Table, settings: CollisionSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scan a tile in sorted order, yielding batches of query indices, neighbour indices and a candidate pair mask."""
    value, replica_mask, block, low, high = (
        tile[name].to_numpy() for name in ("value", "guest", "block", "low", "high")
    )
    sketches = pc.list_flatten(tile["sketch"]).to_numpy().reshape(len(tile), -1)
    order = np.argsort(value)
    radius = settings.reach
    min_collisions = settings.min_collisions
    left = order[block[order] == low]
    right = order[block[order] == high]
    left_sketches = np.asfortranarray(sketches[left])
    right_sketches = np.asfortranarray(sketches[right])
    starts = (
        np.searchsorted(value[right], value[left] - radius)
        if low[0] < high[0]
        else np.arange(len(left)) + 1
    )
    stops = np.searchsorted(value[right], value[left] + radius, "right")
    for batch_start in range(0, len(left), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        neighbours = slice(starts[batch_start], stops[batch][-1])
        is_candidate = (
            count_collisions(
                left_sketches[batch], right_sketches[neighbours], _WINDOW_STEPS
            )
            >= min_collisions
        )
        matches = np.flatnonzero(is_candidate.any(axis=0))
        ranks = neighbours.start + matches
        is_candidate = is_candidate[:, matches]
        is_candidate &= (ranks >= starts[batch, None]) & (ranks < stops[batch, None])
        is_candidate &= (
            replica_mask[left[batch], None] & replica_mask[right[ranks]] == 0
        )
        if is_candidate.any():
            yield left[batch], right[ranks], is_candidate


def _filter_candidates(tile: pa.Table, settings: CollisionSettings) -> pa.Table:
    """Return the rows of a tile that belong to at least one candidate pair."""
    has_candidate = np.zeros(len(tile), bool)
    for queries, points, is_candidate in _iter_candidate_pairs(tile, settings):
        has_candidate[queries[is_candidate.any(axis=1)]] = has_candidate[
            points[is_candidate.any(axis=0)]
        ] = True
    return tile.filter(has_candidate)


def _verify_candidates(tile: pa.Table, settings: CollisionSettings) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine similarity.

    Return one row per linked vector, with its link count in this tile and a representative of its component.
    """
    (matrix, norms), nodes, copies = (
        _matrix(tile["vector"]),
        tile["node"].to_numpy(),
        tile["copies"].to_numpy(),
    )
    link_counts = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for queries, points, is_candidate in _iter_candidate_pairs(tile, settings):
        cosines = (
            matrix[queries] @ matrix[points].T / np.outer(norms[queries], norms[points])
        )
        is_linked = is_candidate & (cosines >= settings.min_cosine)
        link_counts[queries] += is_linked @ copies[points]
        link_counts[points] += copies[queries] @ is_linked
        query_idx, point_idx = np.nonzero(is_linked)
        components = union_sets(components, queries[query_idx], points[point_idx])
    return pa.table(
        {"node": nodes, "other": nodes[components], "partners": link_counts}
    ).filter(link_counts > 0)


def _digest(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns for use as a join key."""
    return F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in range(2)]
    )


def find_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str | None = "label",
    settings: CollisionSettings = DEFAULT_COLLISION_SETTINGS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Vectors may have any dimension, but are compared only if they share the same dimension and non-null ``label``;
    ``label=None`` disables grouping by label. The cosine threshold is inclusive, and pairs below it are never linked.
    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no links. Duplicate rows
    count as separate vectors. ``kept`` is true if the row's id equals its ``component_id``, so it is false for null
    ids. Other columns are ignored, and empty input produces empty output.

    Exact link counts take quadratic work within a cluster of distinct near-duplicates; it is distributed across tasks.
    """
    vector_col = F.col(vector_column)
    label_col = F.col(label) if label else F.lit(0)
    is_finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = F.coalesce(
        label_col.isNotNull() & is_finite & F.exists(vector_col, lambda x: x != 0),
        F.lit(False),
    )
    valid_df = df.filter(is_valid).select(
        F.col(id_column).alias("id"),
        _digest(label_col, F.size(vector_col)).alias("group"),
        _digest(label_col, vector_col).alias("digest"),
        vector_col.alias("vector"),
    )
    distinct_df = valid_df.groupBy("digest", "group", "vector").agg(
        F.count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    tiles_df = _assign_range_tiles(
        _assign_ranges(_compute_sketches(distinct_df, settings), settings),
        settings.block_rows,
    )
    num_partitions = parallelism(df.sparkSession, tiles_df.count() / _ROWS_PER_TASK)
    by_tile = tiles_df.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    candidates_df = materialize(
        by_tile.applyInArrow(
            lambda tile: _filter_candidates(tile, settings), tiles_df.schema
        )
    )
    candidate_vectors_df = skew_aware_join(
        distinct_df.select("node", "vector", "copies"),
        candidates_df.select("node").distinct(),
        ["node"],
        "semi",
    )
    by_tile = (
        candidates_df.join(candidate_vectors_df, "node")
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )
    edges_df = materialize(
        by_tile.applyInArrow(
            lambda tile: _verify_candidates(tile, settings),
            f"{EDGE_SCHEMA}, partners bigint",
        )
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    link_counts_df = distinct_df.join(degrees_df, "node", "left").select(
        "digest", "node", n_links.alias("n_links")
    )
    members_df = salted_join(
        valid_df.select("id", "digest"), link_counts_df, ["digest"]
    ).drop("digest")

    components_df = with_component_min(members_df, edges_df, F.col("id")).select(
        "id", "n_links", "least"
    )
    invalid_df = df.filter(~is_valid).select(id_column, F.lit(0), id_column)
    result_df = components_df.union(invalid_df).toDF(
        id_column, "n_links", "component_id"
    )
    return result_df.withColumn(
        "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))
    )
