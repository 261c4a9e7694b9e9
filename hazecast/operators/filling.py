"""Gap filling: build complete series from the observed rows of a time grid.

A *series* DataFrame has one row per grid timestamp: ``(keys, ts, idx, value, imputed, step, n_rows)``.
Each row carries its index and the series length, so downstream steps can split it without sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.grid import (
    BLOCK_ROWS,
    Timelines,
    is_valid_grid_value,
    with_grid_position,
)
from hazecast.session import parallelism
from hazecast.settings import Keys

_AXIS = ("start", "step", "n_rows")
_ROWS_PER_TASK = 500_000


def _find_block_anchors(observed: DataFrame, keys: Keys, block_rows: int) -> DataFrame:
    """Return the anchors of each block, even an empty one: the nearest observed rows before and after it."""
    block_bounds = observed.groupBy(*keys, *_AXIS, "block").agg(
        F.expr("min(idx) AS first"),
        F.expr("min_by(value, idx) AS first_value"),
        F.expr("max(idx) AS last"),
        F.expr("max_by(value, idx) AS last_value"),
    )
    series_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY block)"
    anchor_ranges = block_bounds.selectExpr(
        "*",
        f"coalesce(lag(block) {series_window}, 0) AS back_to",
        f"coalesce(lead(block) {series_window}, (n_rows - 1) DIV {block_rows}) AS on_to",
    ).selectExpr(
        *keys,
        *_AXIS,
        """stack(2, first, first_value, back_to, block - 1,
                    last, last_value, block + 1, on_to) AS (idx, value, from_block, to_block)""",
    )
    return anchor_ranges.filter("from_block <= to_block").selectExpr(
        *keys,
        *_AXIS,
        "idx",
        "value",
        "explode(sequence(from_block, to_block)) AS block",
    )


def _with_neighbours(
    observed: DataFrame,
    timelines: Timelines,
    keys: Keys,
    block_rows: int,
    only: DataFrame | None = None,
) -> DataFrame:
    """Pair each observed row with the next one. Each block needs only its own rows and two anchors."""
    rows = observed.selectExpr(
        *keys, *_AXIS, "idx", "value", f"idx DIV {block_rows} AS block"
    )
    is_multi_block = f"n_rows > {block_rows}"
    n_multi_block, n_rows = (
        timelines.axes.filter(timelines.passes_gate())
        .selectExpr(f"count_if({is_multi_block})", "sum(n_rows)")
        .first()
    )
    if n_multi_block:
        rows = rows.unionByName(
            _find_block_anchors(rows.filter(is_multi_block), keys, block_rows)
        )
        # Two anchors can expand into a full block of rows, so partitions must not be coalesced by size.
        rows = rows.repartition(
            parallelism(rows.sparkSession, n_rows / _ROWS_PER_TASK), *keys, "block"
        )
    rows = rows if only is None else rows.join(only, [*keys, "block"], "semi")
    block_window = f"OVER (PARTITION BY {', '.join(keys)}, block ORDER BY idx)"
    return rows.selectExpr(
        *keys,
        *_AXIS,
        f"block * {block_rows} AS block_first",
        f"least((block + 1) * {block_rows}, n_rows) - 1 AS block_last",
        "idx AS here",
        "value AS value_here",
        f"lag(idx) {block_window} IS NULL AS is_first",
        f"lead(idx) {block_window} AS next",
        f"lead(value) {block_window} AS value_next",
    )


def fill_gaps(
    observed: DataFrame,
    timelines: Timelines,
    keys: Keys,
    block_rows: int = BLOCK_ROWS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build complete series from observed rows that are already indexed on the grids of ``timelines``.

    Interior gaps of any length are linearly interpolated by index; leading and trailing gaps take
    the nearest observed value. Each observed row is exploded into the rows up to the next one,
    which avoids building and joining an empty grid.
    ``only`` restricts the result to the given ``(keys, block)`` combinations.
    """
    spans = _with_neighbours(observed, timelines, keys, block_rows, only).selectExpr(
        "*",
        "IF(is_first, block_first, here) AS span_first",
        "least(next - 1, block_last) AS span_last",
    )
    rows = spans.filter("span_first <= span_last").selectExpr(
        "*", "explode(sequence(span_first, span_last)) AS idx"
    )
    interpolated = (
        "value_here + (value_next - value_here) * (idx - here) / (next - here)"
    )
    return rows.selectExpr(
        *keys,
        "start + idx * step AS ts",
        "idx",
        f"IF(idx <= here OR next IS NULL, value_here, {interpolated}) AS value",
        "idx != here AS imputed",
        "step",
        "n_rows",
    )


def build_regular_series(
    timelines: Timelines, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build a gap-free series for each key that meets the minimum history and has at least one observed row."""
    return fill_gaps(
        with_grid_position(timelines.instants, timelines).filter(is_valid_grid_value()),
        timelines,
        timelines.keys,
        block_rows,
    )


def find_gap_runs(timelines: Timelines, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per gap that :func:`build_regular_series` fills, without generating the imputed rows."""
    observed = with_grid_position(timelines.instants, timelines).filter(
        is_valid_grid_value()
    )
    non_anchor_rows = _with_neighbours(
        observed, timelines, timelines.keys, block_rows
    ).filter("here BETWEEN block_first AND block_last")
    gap_runs = non_anchor_rows.selectExpr(
        *timelines.keys,
        *_AXIS,
        """stack(2,
            0L, IF(is_first, here, 0), 'leading', NULL, value_here,
            here + 1, coalesce(next, n_rows) - here - 1, IF(next IS NULL, 'trailing', 'inner'), value_here, value_next
        ) AS (first, n_steps, place, value_before, value_after)""",
    )
    return gap_runs.filter("n_steps > 0").selectExpr(
        *timelines.keys,
        "start + first * step AS first_ts",
        "start + (first + n_steps - 1) * step AS last_ts",
        "n_steps",
        "place",
        "value_before",
        "value_after",
    )
