"""Incrementally update stored series with new and late-arriving readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.folders import Folder
from hazecast.functions.times import week_number
from hazecast.operators.cleaning import (
    filter_parameter,
    merge_totals,
    aggregate_readings,
)
from hazecast.operators.filling import fill_gaps
from hazecast.operators.grid import (
    Timelines,
    build_axes_from_weeks,
    is_valid_grid_value,
    with_grid_position,
    summarize_weeks,
    with_gaps,
)
from hazecast.operators.skew import skew_aware_join
from hazecast.session import materialize, run_concurrently, configure_grouping_tasks
from hazecast.settings import CITY, DEFAULT_DATASET, DatasetSettings
from hazecast.sources.store import Table

SERIES = "city string, ts timestamp_ntz, idx bigint, value double, imputed boolean"

_WEEK = ["city", "week"]
_MEAN = [*_WEEK, "ts", "value"]
_TOTALS = """delivery string, city string, week bigint, ts timestamp_ntz, n_readings bigint, n_values bigint,
             total double"""
_KNOWN = "struct<ts: timestamp_ntz, idx: bigint, value: double>"
_WEEKS = f"""city string, week bigint, n bigint, first timestamp_ntz, last timestamp_ntz, n_short bigint,
             longest_short interval day to second, shortest_long interval day to second,
             deliveries array<string>, first_known {_KNOWN}, last_known {_KNOWN}"""

# A value is reported as updated if it changes by more than _REPORTED_MOVE. It is rewritten if it changes
# by more than _STORED_MOVE, which exceeds the floating-point error from a different summation order.
_REPORTED_MOVE = 1e-6
_STORED_MOVE = 1e-10


class SeriesStore:
    """Store ``series``, partitioned by city and row block, and the per-delivery ``totals`` it is derived from.

    The ``weeks`` index holds, per city and week, the statistics needed to infer the time grid and the first and last
    observed rows. A new reading only affects rows between the observations on either side of its week, so only the
    blocks in that dirty interval are rebuilt, from their own totals. A city is fully rebuilt if its grid changes, or
    if an interrupted merge left it in ``unfinished``. Raw readings are never reread. ``block_rows`` must not change
    once the store is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        dest: str,
        settings: DatasetSettings = DEFAULT_DATASET,
        block_rows: int = 8_192,
    ):
        folder = Folder(spark, dest)
        block_col = f"block_of_{block_rows}"
        self.settings = settings
        self._block_rows = block_rows
        self.series = Table(
            folder / "series",
            SERIES,
            ["city", block_col],
            {block_col: f"idx DIV {block_rows}"},
        )
        self.totals = Table(
            folder / "totals",
            _TOTALS,
            ["city", "period"],
            {"period": "floor(week / 52)"},
        )
        self._weeks = Table.bucketed(folder / "weeks", _WEEKS, "city")
        self._unfinished = Table.bucketed(
            folder / "unfinished", "city string, week bigint", "city", buckets=1
        )

    def merge(self, readings: DataFrame, delivery: str) -> DataFrame:
        """Merge a named delivery of readings and return inserted, updated and deleted row counts per city.

        The merge is idempotent: reusing a delivery name replaces that delivery's totals, so a retry
        never double-counts and completes any interrupted merge.
        """
        for table in (self._unfinished, self.totals, self.series, self._weeks):
            table.recover()
        readings = filter_parameter(readings, self.settings.parameter)
        new_totals = aggregate_readings(
            readings, tasks=configure_grouping_tasks(readings)
        )
        new_totals = materialize(
            new_totals.withColumns(
                {"delivery": F.lit(delivery), "week": week_number(F.col("ts"))}
            )
        )
        unfinished_weeks = materialize(self._unfinished.read())
        old_index = self._weeks.read()
        affected_weeks = _union_distinct(
            _WEEK,
            new_totals,
            unfinished_weeks,
            old_index.filter(F.array_contains("deliveries", delivery)),
        )
        old_index = materialize(
            skew_aware_join(
                old_index, affected_weeks.select("city").distinct(), CITY, "semi"
            )
        )

        def replace_delivery(stored_totals: DataFrame) -> DataFrame:
            return stored_totals.filter(F.col("delivery") != delivery).unionByName(
                new_totals
            )

        self._unfinished.replace(affected_weeks, affected_weeks)
        self.totals.update(affected_weeks, replace_delivery, may_empty=True)
        week_index, timelines, extents = self._indexed(
            old_index, affected_weeks, unfinished_weeks
        )
        dirty_blocks = _find_dirty_blocks(
            week_index, affected_weeks, extents, self._block_rows
        )
        if not unfinished_weeks.isEmpty():
            stored_rows = skew_aware_join(
                self.series.read(),
                unfinished_weeks.select("city").distinct(),
                CITY,
                "semi",
            )
            dirty_blocks = _union_distinct(
                dirty_blocks.columns, dirty_blocks, self._in_blocks(stored_rows)
            )
        change_counts = self._rebuild(
            dirty_blocks, week_index, timelines, affected_weeks
        )
        self._weeks.upsert(week_index, CITY, affected_weeks)
        self._unfinished.replace(affected_weeks.limit(0), affected_weeks)
        return change_counts

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"idx DIV {self._block_rows} AS block")

    def _sums(self, weeks: DataFrame) -> DataFrame:
        return skew_aware_join(self.totals.read(weeks), weeks, _WEEK, "semi")

    def _means(
        self, weeks: DataFrame, timelines: Timelines, affected_weeks: DataFrame
    ) -> DataFrame:
        """Return per-timestamp means for ``affected_weeks`` (reused from ``timelines``) and any other ``weeks``."""
        means = timelines.instants.select(*_MEAN)
        if (
            other_weeks := materialize(weeks.join(affected_weeks, _WEEK, "anti"))
        ).isEmpty():
            return means
        return means.union(
            materialize(merge_totals(self._sums(other_weeks)).select(*_MEAN))
        )

    def _indexed(
        self,
        old_index: DataFrame,
        affected_weeks: DataFrame,
        unfinished_weeks: DataFrame,
    ) -> tuple[DataFrame, Timelines, DataFrame]:
        """Return the updated week index, timelines and grid extents of the affected cities.

        The extents hold whether each city's grid changed (``moved``) and the larger of its old and new row counts.
        """
        period_totals = self.totals.read(affected_weeks)
        deliveries = period_totals.groupBy(*_WEEK).agg(
            F.expr("sort_array(collect_set(delivery)) AS deliveries")
        )
        instants = materialize(
            with_gaps(
                merge_totals(
                    skew_aware_join(period_totals, affected_weeks, _WEEK, "semi")
                ).select(*_MEAN)
            )
        )
        new_entries = summarize_weeks(instants).join(deliveries, _WEEK)
        week_index = materialize(
            old_index.join(affected_weeks, _WEEK, "anti").unionByName(
                new_entries, allowMissingColumns=True
            )
        )
        timelines = Timelines(
            CITY,
            instants,
            materialize(build_axes_from_weeks(week_index)),
            self.settings.min_instants,
        )

        grid = F.when(timelines.passes_gate(), F.struct("start", "step")).alias("grid")
        old_grids, new_grids = (
            axes.select("city", "n_rows", grid)
            for axes in (build_axes_from_weeks(old_index), timelines.axes)
        )
        joined_grids = (
            old_grids.join(unfinished_weeks, "city", "anti")
            .alias("old")
            .join(new_grids.alias("new"), "city", "full")
        )
        extents = joined_grids.filter(
            "old.grid IS NOT NULL OR new.grid IS NOT NULL"
        ).selectExpr(
            "city",
            "NOT old.grid <=> new.grid AS moved",
            "greatest(old.n_rows, new.n_rows) AS n_rows",
        )
        extents = materialize(extents)

        stale_weeks = _union_distinct(
            _WEEK,
            affected_weeks,
            week_index.join(extents.filter("moved"), "city", "semi"),
        )
        week_bounds = (
            with_grid_position(
                self._means(stale_weeks, timelines, affected_weeks), timelines
            )
            .filter(is_valid_grid_value())
            .groupBy(*_WEEK)
            .agg(
                F.expr(
                    "struct(min(ts) AS ts, min(idx) AS idx, min_by(value, ts) AS value) AS first_known"
                ),
                F.expr(
                    "struct(max(ts) AS ts, max(idx) AS idx, max_by(value, ts) AS value) AS last_known"
                ),
            )
        )
        refreshed_entries = (
            week_index.join(stale_weeks, _WEEK, "semi")
            .drop("first_known", "last_known")
            .join(week_bounds, _WEEK, "left")
        )
        return (
            materialize(
                week_index.join(stale_weeks, _WEEK, "anti").unionByName(
                    refreshed_entries
                )
            ),
            timelines,
            extents,
        )

    def _rebuild(
        self,
        dirty_blocks: DataFrame,
        week_index: DataFrame,
        timelines: Timelines,
        affected_weeks: DataFrame,
    ) -> DataFrame:
        """Recompute ``dirty_blocks`` from their totals and the index's observed rows, and write those that changed."""
        block_rows = self._block_rows
        week_range = [
            week_number(F.expr(f"start + (block * {block_rows} + {offset}) * step"))
            for offset in (0, block_rows - 1)
        ]
        spanned_weeks = dirty_blocks.join(timelines.axes, "city").select(
            "city", F.explode(F.sequence(*week_range)).alias("week")
        )
        weeks_to_read = _union_distinct(
            _WEEK, week_index.join(spanned_weeks, _WEEK, "semi"), affected_weeks
        )
        boundary_rows = week_index.join(weeks_to_read, _WEEK, "anti").selectExpr(
            "city", "inline(array(first_known, last_known))"
        )
        observations = (
            self._means(weeks_to_read, timelines, affected_weeks)
            .drop("week")
            .union(_union_distinct(["city", "ts", "value"], boundary_rows))
        )

        def get_block_starts(blocks: DataFrame) -> DataFrame:
            return blocks.selectExpr("city", f"block * {block_rows} AS idx")

        old_series, new_series = run_concurrently(
            dirty_blocks.sparkSession,
            lambda: self.series.read(get_block_starts(dirty_blocks)),
            lambda: materialize(
                fill_gaps(
                    with_grid_position(observations, timelines).filter(
                        is_valid_grid_value()
                    ),
                    timelines,
                    CITY,
                    block_rows,
                    only=dirty_blocks,
                )
            ),
        )
        changes = materialize(
            _diff_series(self._in_blocks(old_series), self._in_blocks(new_series))
        )
        changed_blocks = _union_distinct(
            dirty_blocks.columns,
            changes.filter("differs").withColumn("block", F.explode("blocks")),
        )
        self.series.replace(
            skew_aware_join(
                self._in_blocks(new_series),
                changed_blocks,
                dirty_blocks.columns,
                "semi",
            ),
            get_block_starts(changed_blocks),
        )
        count_exprs = [
            F.sum(name).alias(name) for name in ("n_inserted", "n_updated", "n_deleted")
        ]
        return changes.groupBy("city").agg(*count_exprs)


def _union_distinct(columns: list[str], *dfs: DataFrame) -> DataFrame:
    return materialize(
        reduce(DataFrame.union, [df.select(*columns) for df in dfs]).distinct()
    )


def _find_dirty_blocks(
    week_index: DataFrame,
    affected_weeks: DataFrame,
    extents: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Return the ``(city, block)`` pairs to rebuild.

    These cover the rows between the observations on either side of each affected week, or every row
    if the city's grid changed.
    """

    def preceding_window(order: Column) -> WindowSpec:
        return (
            Window.partitionBy("city")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    neighbor_cols = {
        "before": F.max("last_known.idx").over(preceding_window(F.asc("week"))),
        "after": F.min("first_known.idx").over(preceding_window(F.desc("week"))),
    }
    flagged_weeks = week_index.join(
        affected_weeks.withColumn("is_touched", F.lit(True)), _WEEK, "full"
    ).withColumns(neighbor_cols)
    intervals = (
        flagged_weeks.filter("is_touched")
        .join(extents, "city")
        .selectExpr(
            "city",
            "IF(moved, 0, coalesce(before + 1, 0)) AS first",
            "IF(moved, n_rows, coalesce(after, n_rows)) - 1 AS last",
        )
    )
    block_expr = (
        f"explode(sequence(first DIV {block_rows}, last DIV {block_rows})) AS block"
    )
    return _union_distinct(
        ["city", "block"],
        intervals.filter("first <= last").distinct().selectExpr("city", block_expr),
    )


def _diff_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare rows by city and timestamp, and count the changes by city and by their old and new ``blocks``."""
    joined = old.alias("old").join(new.alias("new"), ["city", "ts"], "full")

    def change_predicate(tolerance: float) -> str:
        return f"old.imputed != new.imputed OR abs(old.value - new.value) > {tolerance}"

    return joined.groupBy(
        "city", F.expr("array_compact(array(old.block, new.block)) AS blocks")
    ).agg(
        F.expr("count_if(old.idx IS NULL) AS n_inserted"),
        F.expr(f"count_if({change_predicate(_REPORTED_MOVE)}) AS n_updated"),
        F.expr("count_if(new.idx IS NULL) AS n_deleted"),
        F.expr(
            f"bool_or(NOT old.idx <=> new.idx OR {change_predicate(_STORED_MOVE)}) AS differs"
        ),
    )
